-- compare_script_days: reference result in DuckDB SQL over the stored tables.
WITH r AS (
  SELECT *, CASE WHEN timestamp < TIMESTAMPTZ '2026-05-01 00:00:00+00' THEN 'before' ELSE 'after' END AS day
  FROM requests
  WHERE timestamp >= TIMESTAMPTZ '2026-04-30 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-05-02 00:00:00+00'),
d AS (
  SELECT script_name, day, count(*)::BIGINT AS n, (count(*) FILTER (status > 400))::BIGINT AS errors,
    sum(request_time::DOUBLE) / count(*) AS average, quantile_cont(request_time::DOUBLE, 0.95) AS p95
  FROM r GROUP BY ALL)
SELECT script_name, coalesce(b.n, 0) AS request_count_before, coalesce(a.n, 0) AS request_count_after,
  coalesce(b.errors, 0) AS errors_before, coalesce(a.errors, 0) AS errors_after,
  b.average AS request_time_avg_before, a.average AS request_time_avg_after,
  b.p95 AS request_time_95_before, a.p95 AS request_time_95_after,
  a.p95 / nullif(b.p95, 0) - 1 AS request_time_95_change
FROM (SELECT * FROM d WHERE day = 'before') AS b FULL JOIN (SELECT * FROM d WHERE day = 'after') AS a USING (script_name)
