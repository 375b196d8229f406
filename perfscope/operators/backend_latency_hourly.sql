-- backend_latency_hourly: reference result in DuckDB SQL over the stored tables.
SELECT coalesce(list_filter(t.tags, lambda x: x.name = 'group')[1].value, '') AS "group",
  coalesce(list_filter(t.tags, lambda x: x.name = 'server')[1].value, '') AS server,
  make_timestamptz(epoch_us(timestamp) // 3600000000 * 3600000000) AS timestamp,
  count(*)::BIGINT AS timers, sum(coalesce(t.hit_count, 0))::BIGINT AS hit_count,
  sum(coalesce(t.value, 0)::DOUBLE) AS value_total, sum(coalesce(t.utime, 0)::DOUBLE) AS utime_total,
  sum(coalesce(t.stime, 0)::DOUBLE) AS stime_total, max(coalesce(t.value, 0)) AS value_max,
  quantile_cont(coalesce(t.value, 0)::DOUBLE, 0.9) AS value_90, quantile_cont(coalesce(t.value, 0)::DOUBLE, 0.95) AS value_95,
  quantile_cont(coalesce(t.value, 0)::DOUBLE, 0.99) AS value_99
FROM (SELECT timestamp, unnest(timers) AS t FROM requests) AS e
WHERE t IS NOT NULL
GROUP BY ALL
