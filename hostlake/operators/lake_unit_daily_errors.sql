-- Records and errors per unit and UTC day over stored rows, first stored copy per key.
WITH s AS (SELECT * FROM lake_journal WHERE file_name LIKE '%.parquet'),
r AS (SELECT *, row_number() OVER (PARTITION BY seqnum_id, seqnum ORDER BY file_name, ts, systemd_unit, priority) AS rn FROM s)
SELECT CAST(ts AS DATE) AS date, systemd_unit, count(*) AS records,
       count(*) FILTER (WHERE priority <= 3) AS errors
FROM r WHERE rn = 1 GROUP BY 1, 2
