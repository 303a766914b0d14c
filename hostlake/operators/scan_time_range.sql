-- Stored rows with 2026-03-03T00:00Z <= ts < 2026-03-03T06:00Z, whatever their folder.
SELECT seqnum_id, seqnum, ts, host, date, hour, file_name FROM lake_journal
WHERE file_name LIKE '%.parquet'
  AND ts >= TIMESTAMPTZ '2026-03-03 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-03 06:00:00+00'
