-- rollup_totals: reference result in DuckDB SQL over the stored tables.
SELECT
  server_name,
  make_timestamptz(epoch_us(timestamp) // 3600000000 * 3600000000) AS timestamp,
  count(*)::BIGINT AS request_count,
  sum(request_time::DOUBLE) AS request_time_total,
  sum(document_size)::BIGINT AS document_size_total,
  sum(memory_peak)::BIGINT AS memory_peak_total,
  sum(memory_footprint)::BIGINT AS memory_footprint_total,
  sum(utime::DOUBLE) AS utime_total,
  sum(stime::DOUBLE) AS stime_total
FROM requests
GROUP BY ALL
