-- Per journal: highest stored seqnum, the smallest cursor among its rows, and stored rows.
WITH s AS (SELECT * FROM lake_journal WHERE file_name LIKE '%.parquet'),
top AS (SELECT seqnum_id, max(seqnum) AS last_seqnum, count(*) AS rows FROM s GROUP BY seqnum_id)
SELECT t.seqnum_id, t.last_seqnum,
       (SELECT min(cursor) FROM s WHERE s.seqnum_id = t.seqnum_id AND s.seqnum = t.last_seqnum) AS cursor,
       t.rows
FROM top t
