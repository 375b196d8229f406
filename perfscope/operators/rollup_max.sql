-- rollup_max: reference result in DuckDB SQL over the stored tables.
SELECT
  server_name,
  make_timestamptz(epoch_us(timestamp) // 3600000000 * 3600000000) AS timestamp,
  max(request_time) AS request_time_max,
  max(document_size) AS document_size_max,
  max(memory_peak) AS memory_peak_max,
  max(memory_footprint) AS memory_footprint_max,
  max(utime) AS utime_max,
  max(stime) AS stime_max
FROM requests
GROUP BY ALL
