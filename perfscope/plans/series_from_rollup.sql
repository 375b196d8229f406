-- series_from_rollup: reference result in DuckDB SQL over the stored tables.
WITH r AS (
  SELECT *, (epoch_us(b) // 1000000 // 60) * 60 * 1000 AS t
  FROM (SELECT *, make_timestamptz(epoch_us(timestamp) // 5000000 * 5000000) AS b FROM requests) AS s
  WHERE b >= TIMESTAMPTZ '2026-04-30 21:00:00+00' AND b <= TIMESTAMPTZ '2026-05-01 03:00:00+00'),
e AS (
  SELECT t, list(struct_pack(status := status, requests := n) ORDER BY status) AS errors
  FROM (SELECT t, status, count(*)::BIGINT AS n FROM r WHERE status > 400 GROUP BY ALL) AS s GROUP BY t)
SELECT t, count(*) / 60.0 AS rps,
  max(request_time)::DOUBLE AS request_time_max, quantile_cont(request_time::DOUBLE, 0.9) AS request_time_90,
  quantile_cont(request_time::DOUBLE, 0.95) AS request_time_95, quantile_cont(request_time::DOUBLE, 0.99) AS request_time_99,
  max(utime)::DOUBLE AS cpu_max, quantile_cont(utime::DOUBLE, 0.9) AS cpu_90,
  quantile_cont(utime::DOUBLE, 0.95) AS cpu_95, quantile_cont(utime::DOUBLE, 0.99) AS cpu_99,
  max(memory_footprint)::DOUBLE AS memory_max, quantile_cont(memory_footprint::DOUBLE, 0.9) AS memory_90,
  quantile_cont(memory_footprint::DOUBLE, 0.95) AS memory_95, quantile_cont(memory_footprint::DOUBLE, 0.99) AS memory_99,
  sum(document_size)::DOUBLE / 60 AS traffic,
  coalesce(any_value(e.errors), []) AS errors
FROM r LEFT JOIN e USING (t)
GROUP BY t
ORDER BY t
