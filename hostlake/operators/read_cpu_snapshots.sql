-- Landed CPU snapshots, unchanged.
SELECT host, boot_id, ts, body, landed_at FROM stat_snapshots
