-- Per stored sample and counter: total, core sum and count, diff and the balance check.
WITH s AS (SELECT DISTINCT host, boot_id, (ts - (((ts % 1000) + 1000) % 1000)) // 1000 AS us, cpu,
                  "user", nice, system, idle, iowait, irq, soft_irq, steal
           FROM lake_cpu WHERE file_name LIKE '%.parquet'),
l AS (UNPIVOT s ON "user", nice, system, idle, iowait, irq, soft_irq, steal INTO NAME counter VALUE v),
g AS (SELECT host, boot_id, us, counter,
             max(v) FILTER (WHERE cpu = 'all') AS total,
             coalesce(sum(v) FILTER (WHERE regexp_full_match(cpu, '[0-9]+')), 0) AS core_sum,
             count(*) FILTER (WHERE regexp_full_match(cpu, '[0-9]+')) AS n_cores
      FROM l GROUP BY ALL)
SELECT host, boot_id, make_timestamp(us) AS ts, counter, total, CAST(core_sum AS BIGINT) AS core_sum, n_cores,
       CAST(total - core_sum AS BIGINT) AS diff,
       coalesce(total IS NOT NULL AND total - core_sum BETWEEN 0 AND n_cores, false) AS ok
FROM g
