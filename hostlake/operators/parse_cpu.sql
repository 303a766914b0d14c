-- One row per CPU line of every accepted snapshot, with its eight counters.
WITH lines AS (SELECT s.*, list_filter(string_split(coalesce(body, ''), chr(10)), lambda x: starts_with(x, 'cpu')) AS cl FROM stat_snapshots s),
toks AS (SELECT *, list_transform(cl, lambda x: list_filter(regexp_split_to_array(x, '[ \t\r]+'), lambda t: t <> '')) AS tk FROM lines),
faults AS (SELECT *, list_filter(list_transform(tk, lambda t: CASE WHEN len(t) < 9 THEN 'too_few_fields'
             WHEN NOT list_bool_and(list_transform(t[2:9], lambda v: regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) THEN 'bad_counter' END),
             lambda r: r IS NOT NULL) AS f FROM toks),
reasons AS (SELECT *, CASE WHEN body IS NULL THEN 'read_error' WHEN len(cl) = 0 THEN 'no_cpu_lines' ELSE f[1] END AS reason FROM faults),
rows AS (SELECT host, boot_id, ts, unnest(tk) AS t FROM reasons WHERE reason IS NULL)
SELECT host, boot_id, ts, CASE WHEN t[1] = 'cpu' THEN 'all' ELSE t[1][4:] END AS cpu,
       CAST(t[2] AS BIGINT) AS "user", CAST(t[3] AS BIGINT) AS nice, CAST(t[4] AS BIGINT) AS system,
       CAST(t[5] AS BIGINT) AS idle, CAST(t[6] AS BIGINT) AS iowait, CAST(t[7] AS BIGINT) AS irq,
       CAST(t[8] AS BIGINT) AS soft_irq, CAST(t[9] AS BIGINT) AS steal
FROM rows
