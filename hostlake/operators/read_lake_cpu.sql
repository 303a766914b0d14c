-- Stored CPU rows, nanosecond ts rounded down to microseconds.
SELECT host, boot_id,
       make_timestamp((ts - (((ts % 1000) + 1000) % 1000)) // 1000) AS ts,
       cpu, "user", nice, system, idle, iowait, irq, soft_irq, steal, date, hour, file_name
FROM lake_cpu WHERE file_name LIKE '%.parquet'
