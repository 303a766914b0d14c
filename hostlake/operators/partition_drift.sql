-- Per folder: rows, rows filed outside their own UTC hour, and the largest offset in hours.
WITH s AS (SELECT *, epoch(date_trunc('hour', ts)) AS row_h,
                  epoch(strptime(date || ' ' || hour, '%Y-%m-%d %H')::TIMESTAMP) AS dir_h
           FROM lake_journal WHERE file_name LIKE '%.parquet')
SELECT date, hour, count(*) AS rows,
       count(*) FILTER (WHERE row_h <> dir_h) AS drifted,
       CAST(max(abs(row_h - dir_h)) / 3600 AS BIGINT) AS max_offset_h
FROM s GROUP BY date, hour
