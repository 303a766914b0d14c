-- Stored journal rows: torn .parquet.tmp files do not count.
SELECT * FROM lake_journal WHERE file_name LIKE '%.parquet'
