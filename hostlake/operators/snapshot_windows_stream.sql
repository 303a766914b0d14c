-- Final result of the stream: accepted and rejected deliveries per host and UTC minute.
WITH lines AS (SELECT s.*, list_filter(string_split(coalesce(body, ''), chr(10)), lambda x: starts_with(x, 'cpu')) AS cl FROM stat_snapshots s),
toks AS (SELECT *, list_transform(cl, lambda x: list_filter(regexp_split_to_array(x, '[ \t\r]+'), lambda t: t <> '')) AS tk FROM lines),
faults AS (SELECT *, list_filter(list_transform(tk, lambda t: CASE WHEN len(t) < 9 THEN 'too_few_fields'
             WHEN NOT list_bool_and(list_transform(t[2:9], lambda v: regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) THEN 'bad_counter' END),
             lambda r: r IS NOT NULL) AS f FROM toks),
reasons AS (SELECT *, CASE WHEN body IS NULL THEN 'read_error' WHEN len(cl) = 0 THEN 'no_cpu_lines' ELSE f[1] END AS reason FROM faults)
SELECT host, date_trunc('minute', ts) AS window_start,
       count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM reasons GROUP BY 1, 2
