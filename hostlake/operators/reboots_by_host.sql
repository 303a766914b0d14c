-- Per host: distinct boots, reboots and the boot of the latest sample (smallest id on a tie).
WITH r AS (SELECT host, boot_id, ts, row_number() OVER (PARTITION BY host ORDER BY ts DESC, boot_id) AS rn FROM stat_snapshots),
b AS (SELECT host, count(DISTINCT boot_id) AS boots FROM stat_snapshots GROUP BY host)
SELECT b.host, b.boots, b.boots - 1 AS reboots, r.boot_id AS last_boot_id, r.ts AS last_ts
FROM b JOIN r ON r.host = b.host AND r.rn = 1
