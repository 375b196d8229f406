-- report_by_browser: reference result in DuckDB SQL over the stored tables.
SELECT
  coalesce(list_filter(tags, lambda x: x.name = 'Browser')[1].value, '') AS browser,
  count(*)::BIGINT AS request_count,
  max(request_time) AS request_time_max,
  sum(request_time::DOUBLE) / count(*) AS request_time_avg,
  quantile_cont(request_time::DOUBLE, [0.9, 0.95, 0.99]) AS request_time_quantiles,
  sum(utime::DOUBLE) AS utime_total,
  sum(stime::DOUBLE) AS stime_total,
  sum(document_size)::BIGINT AS traffic_total,
  sum(memory_footprint)::BIGINT AS memory_footprint_total
FROM requests
GROUP BY ALL
