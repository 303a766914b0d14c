-- Intervals of stored CPU series: totals, busy ticks, busy share and validity.
WITH s AS (SELECT DISTINCT host, boot_id, (ts - (((ts % 1000) + 1000) % 1000)) // 1000 AS us, cpu,
                  "user", nice, system, idle, iowait, irq, soft_irq, steal
           FROM lake_cpu WHERE file_name LIKE '%.parquet'),
d AS (SELECT host, boot_id, cpu, us, lag(us) OVER w AS prev_us,
             "user" - lag("user") OVER w AS du, nice - lag(nice) OVER w AS dn, system - lag(system) OVER w AS ds,
             idle - lag(idle) OVER w AS di, iowait - lag(iowait) OVER w AS dw, irq - lag(irq) OVER w AS dq,
             soft_irq - lag(soft_irq) OVER w AS dsi, steal - lag(steal) OVER w AS dst
      FROM s WINDOW w AS (PARTITION BY host, boot_id, cpu ORDER BY us)),
t AS (SELECT *, du + dn + ds + di + dw + dq + dsi + dst AS total,
             (du < 0 OR dn < 0 OR ds < 0 OR di < 0 OR dw < 0 OR dq < 0 OR dsi < 0 OR dst < 0) AS neg
      FROM d WHERE prev_us IS NOT NULL)
SELECT host, boot_id, cpu, make_timestamp(prev_us) AS prev_ts, make_timestamp(us) AS ts, total,
       total - di - dw AS busy_ticks,
       CASE WHEN NOT neg AND total <> 0 THEN (total - di - dw) / total END AS busy,
       (NOT neg AND total <> 0) AS valid
FROM t
