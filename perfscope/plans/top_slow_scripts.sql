-- top_slow_scripts: reference result in DuckDB SQL over the stored tables.
SELECT
  script_name,
  count(*)::BIGINT AS request_count,
  count(*) / 10800.0 AS rps,
  sum(request_time::DOUBLE) / count(*) AS request_time_avg,
  max(request_time) AS request_time_max,
  quantile_cont(request_time::DOUBLE, 0.9) AS request_time_90,
  quantile_cont(request_time::DOUBLE, 0.95) AS request_time_95,
  quantile_cont(request_time::DOUBLE, 0.99) AS request_time_99,
  sum(utime::DOUBLE) / count(*) AS utime,
  sum(stime::DOUBLE) / count(*) AS stime,
  sum(document_size)::DOUBLE / 10800 AS traffic,
  sum(memory_footprint)::DOUBLE / count(*) AS memory
FROM (SELECT *, make_timestamptz(epoch_us(timestamp) // 5000000 * 5000000) AS b FROM requests) AS r
WHERE b >= TIMESTAMPTZ '2026-05-01 09:00:00+00' AND b <= TIMESTAMPTZ '2026-05-01 12:00:00+00'
GROUP BY script_name
ORDER BY request_time_99 DESC, script_name
LIMIT 10
