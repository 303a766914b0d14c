-- One row per stored key, from the copy in the smallest file name.
WITH s AS (SELECT * FROM lake_journal WHERE file_name LIKE '%.parquet'),
r AS (SELECT *, row_number() OVER (PARTITION BY seqnum_id, seqnum ORDER BY file_name, cursor, ts, host) AS rn,
             count(*) OVER (PARTITION BY seqnum_id, seqnum) AS copies FROM s)
SELECT seqnum_id, seqnum, cursor, ts, host, file_name, copies FROM r WHERE rn = 1
