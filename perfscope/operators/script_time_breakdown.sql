-- script_time_breakdown: reference result in DuckDB SQL over the stored tables.
WITH r AS (SELECT *, row_number() OVER () AS id FROM requests),
t AS (
  SELECT id, script_name, coalesce(list_filter(t.tags, lambda x: x.name = 'group')[1].value, '') AS "group", t
  FROM (SELECT id, script_name, unnest(timers) AS t FROM r) AS e WHERE t IS NOT NULL),
s AS (SELECT script_name, sum(request_time::DOUBLE) AS total FROM requests GROUP BY ALL)
SELECT t.script_name, "group", count(DISTINCT id)::BIGINT AS requests, count(*)::BIGINT AS timers,
  sum(coalesce(t.hit_count, 0))::BIGINT AS hit_count, sum(coalesce(t.value, 0)::DOUBLE) AS value_total,
  sum(coalesce(t.utime, 0)::DOUBLE) AS utime_total, sum(coalesce(t.stime, 0)::DOUBLE) AS stime_total,
  sum(coalesce(t.value, 0)::DOUBLE) / nullif(any_value(total), 0) AS time_share
FROM t JOIN s ON s.script_name = t.script_name
GROUP BY ALL
