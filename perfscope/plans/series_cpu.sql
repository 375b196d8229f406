-- series_cpu: reference result in DuckDB SQL over the stored tables.
SELECT (epoch_us(b) // 1000000 // 5) * 5 * 1000 AS t, max(utime)::DOUBLE AS max,
  quantile_cont(utime::DOUBLE, 0.9) AS p90, quantile_cont(utime::DOUBLE, 0.95) AS p95, quantile_cont(utime::DOUBLE, 0.99) AS p99
FROM (SELECT *, make_timestamptz(epoch_us(timestamp) // 5000000 * 5000000) AS b FROM requests) AS r
WHERE b >= TIMESTAMPTZ '2026-04-30 21:00:00+00' AND b <= TIMESTAMPTZ '2026-05-01 03:00:00+00'
GROUP BY 1
ORDER BY t
