-- Per lake file of either source, torn ones included: folder, committed flag, rows and time span.
WITH j AS (SELECT 'journal' AS source, file_name, date, hour, ts FROM lake_journal),
c AS (SELECT 'cpu' AS source, file_name, date, hour,
             make_timestamp((ts - (((ts % 1000) + 1000) % 1000)) // 1000)::TIMESTAMPTZ AS ts FROM lake_cpu),
u AS (SELECT * FROM j UNION ALL SELECT * FROM c)
SELECT source, file_name, min(date) AS date, min(hour) AS hour, file_name LIKE '%.parquet' AS committed,
       count(*) AS rows, min(ts) AS min_ts, max(ts) AS max_ts
FROM u GROUP BY source, file_name
