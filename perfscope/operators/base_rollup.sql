-- base_rollup: reference result in DuckDB SQL over the stored tables.
SELECT
  schema AS schema,
  status AS status,
  hostname AS hostname,
  server_name AS server_name,
  script_name AS script_name,
  make_timestamptz(epoch_us(timestamp) // 5000000 * 5000000) AS timestamp,
  count(*)::BIGINT AS request_count,
  sum(request_time::DOUBLE) AS request_time_total,
  max(request_time) AS request_time_max,
  quantile_cont(request_time::DOUBLE, [0.9, 0.95, 0.99]) AS request_time_quantiles,
  sum(document_size)::BIGINT AS document_size_total,
  max(document_size) AS document_size_max,
  quantile_cont(document_size::DOUBLE, [0.9, 0.95, 0.99]) AS document_size_quantiles,
  sum(memory_peak)::BIGINT AS memory_peak_total,
  max(memory_peak) AS memory_peak_max,
  quantile_cont(memory_peak::DOUBLE, [0.9, 0.95, 0.99]) AS memory_peak_quantiles,
  sum(memory_footprint)::BIGINT AS memory_footprint_total,
  max(memory_footprint) AS memory_footprint_max,
  quantile_cont(memory_footprint::DOUBLE, [0.9, 0.95, 0.99]) AS memory_footprint_quantiles,
  sum(utime::DOUBLE) AS utime_total,
  max(utime) AS utime_max,
  quantile_cont(utime::DOUBLE, [0.9, 0.95, 0.99]) AS utime_quantiles,
  sum(stime::DOUBLE) AS stime_total,
  max(stime) AS stime_max,
  quantile_cont(stime::DOUBLE, [0.9, 0.95, 0.99]) AS stime_quantiles
FROM requests
GROUP BY ALL
