-- Per boot: distinct samples, span and the shortest and longest gap in seconds.
WITH s AS (SELECT DISTINCT host, boot_id, ts FROM stat_snapshots),
g AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY host, boot_id ORDER BY ts))) / 1e6 AS gap FROM s)
SELECT host, boot_id, count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts,
       min(gap) AS min_gap_s, max(gap) AS max_gap_s
FROM g GROUP BY host, boot_id
