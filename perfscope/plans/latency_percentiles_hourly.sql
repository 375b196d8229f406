-- latency_percentiles_hourly: reference result in DuckDB SQL over the stored tables.
SELECT
  make_timestamptz(epoch_us(timestamp) // 3600000000 * 3600000000) AS timestamp,
  count(*)::BIGINT AS request_count,
  quantile_cont(request_time::DOUBLE, 0.9) AS p90,
  quantile_cont(request_time::DOUBLE, 0.95) AS p95,
  quantile_cont(request_time::DOUBLE, 0.99) AS p99
FROM requests
GROUP BY 1
