-- Per profile: routes, validity and the first failing rule.
WITH g AS (SELECT profile, count(*) AS sources,
                  count(*) FILTER (WHERE max_rows <= 0 OR max_age_ms <= 0) AS bad,
                  count(DISTINCT source) AS distinct_sources
           FROM sink_routes GROUP BY profile)
SELECT profile, sources,
       bad = 0 AND distinct_sources = sources AS valid,
       CASE WHEN bad > 0 THEN 'non_positive_limit' WHEN distinct_sources < sources THEN 'duplicate_source' END AS reason
FROM g
