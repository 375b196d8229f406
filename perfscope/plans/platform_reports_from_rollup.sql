-- platform_reports_from_rollup: reference result in DuckDB SQL over the stored tables.
WITH r AS (
  SELECT *, coalesce(list_filter(tags, lambda x: x.name = 'OS')[1].value, '') AS os,
    coalesce(list_filter(tags, lambda x: x.name = 'Device')[1].value, '') AS device,
    coalesce(list_filter(tags, lambda x: x.name = 'Browser')[1].value, '') AS browser
  FROM requests)
SELECT
  concat_ws(',', CASE WHEN grouping(os) = 0 THEN 'os' END, CASE WHEN grouping(device) = 0 THEN 'device' END, CASE WHEN grouping(browser) = 0 THEN 'browser' END) AS grouping,
  os, device, browser,
  count(*)::BIGINT AS request_count,
  max(request_time) AS request_time_max,
  sum(request_time::DOUBLE) / count(*) AS request_time_avg,
  quantile_cont(request_time::DOUBLE, [0.9, 0.95, 0.99]) AS request_time_quantiles,
  sum(utime::DOUBLE) AS utime_total,
  sum(stime::DOUBLE) AS stime_total,
  sum(document_size)::BIGINT AS traffic_total,
  sum(memory_footprint)::BIGINT AS memory_footprint_total
FROM r
GROUP BY GROUPING SETS ((os), (device), (browser), (device, browser))
