-- The ten hosts with the highest busy share over valid 'all' intervals, ties by host.
WITH lines AS (SELECT s.*, list_filter(string_split(coalesce(body, ''), chr(10)), lambda x: starts_with(x, 'cpu')) AS cl FROM stat_snapshots s),
toks AS (SELECT *, list_transform(cl, lambda x: list_filter(regexp_split_to_array(x, '[ \t\r]+'), lambda t: t <> '')) AS tk FROM lines),
faults AS (SELECT *, list_filter(list_transform(tk, lambda t: CASE WHEN len(t) < 9 THEN 'too_few_fields'
             WHEN NOT list_bool_and(list_transform(t[2:9], lambda v: regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) THEN 'bad_counter' END),
             lambda r: r IS NOT NULL) AS f FROM toks),
reasons AS (SELECT *, CASE WHEN body IS NULL THEN 'read_error' WHEN len(cl) = 0 THEN 'no_cpu_lines' ELSE f[1] END AS reason FROM faults),
rows AS (SELECT host, boot_id, ts, unnest(tk) AS t FROM reasons WHERE reason IS NULL),
cpu AS (SELECT DISTINCT host, boot_id, ts, CASE WHEN t[1] = 'cpu' THEN 'all' ELSE t[1][4:] END AS cpu,
       CAST(t[2] AS BIGINT) AS "user", CAST(t[3] AS BIGINT) AS nice, CAST(t[4] AS BIGINT) AS system,
       CAST(t[5] AS BIGINT) AS idle, CAST(t[6] AS BIGINT) AS iowait, CAST(t[7] AS BIGINT) AS irq,
       CAST(t[8] AS BIGINT) AS soft_irq, CAST(t[9] AS BIGINT) AS steal
FROM rows),
d AS (SELECT host, boot_id, cpu, ts, lag(ts) OVER w AS prev_ts,
             "user" - lag("user") OVER w AS d_user, nice - lag(nice) OVER w AS d_nice,
             system - lag(system) OVER w AS d_system, idle - lag(idle) OVER w AS d_idle,
             iowait - lag(iowait) OVER w AS d_iowait, irq - lag(irq) OVER w AS d_irq,
             soft_irq - lag(soft_irq) OVER w AS d_soft_irq, steal - lag(steal) OVER w AS d_steal
      FROM cpu WINDOW w AS (PARTITION BY host, boot_id, cpu ORDER BY ts)),
t AS (SELECT *, d_user + d_nice + d_system + d_idle + d_iowait + d_irq + d_soft_irq + d_steal AS total,
             (d_user < 0 OR d_nice < 0 OR d_system < 0 OR d_idle < 0 OR d_iowait < 0 OR d_irq < 0
              OR d_soft_irq < 0 OR d_steal < 0) AS neg
      FROM d WHERE prev_ts IS NOT NULL),
u AS (SELECT host, boot_id, cpu, prev_ts, ts, d_user, d_nice, d_system, d_idle, d_iowait, d_irq, d_soft_irq, d_steal,
       total, total - d_idle - d_iowait AS busy_ticks,
       CASE WHEN NOT neg AND total <> 0 THEN (total - d_idle - d_iowait) / total END AS busy,
       (NOT neg AND total <> 0) AS valid
FROM t),
h AS (SELECT host, sum(busy_ticks) / sum(total) AS busy, sum(total) AS ticks FROM u WHERE cpu = 'all' AND valid GROUP BY host),
r AS (SELECT CAST(row_number() OVER (ORDER BY busy DESC, host) AS INTEGER) AS rank, host, busy, ticks FROM h)
SELECT rank, host, busy, ticks FROM r WHERE rank <= 10
