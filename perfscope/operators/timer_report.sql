-- timer_report: reference result in DuckDB SQL over the stored tables.
SELECT coalesce(list_filter(t.tags, lambda x: x.name = 'group')[1].value, '') AS "group", count(*)::BIGINT AS timers, sum(t.hit_count)::BIGINT AS hit_count,
  sum(t.value::DOUBLE) AS value_total, sum(t.utime::DOUBLE) AS utime_total, sum(t.stime::DOUBLE) AS stime_total, max(t.value) AS value_max
FROM (SELECT unnest(timers) AS t FROM requests) AS e
GROUP BY 1
