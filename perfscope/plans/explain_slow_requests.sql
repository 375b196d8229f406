-- explain_slow_requests: reference result in DuckDB SQL over the stored tables.
WITH r AS (SELECT *, row_number() OVER () AS id, request_time > 1 AND NOT isnan(request_time) AS slow FROM requests),
f AS (
  SELECT id, slow, 'hostname' AS feature, hostname AS value FROM r
  UNION ALL SELECT id, slow, 'schema', schema FROM r
  UNION ALL SELECT id, slow, 'status', status::VARCHAR FROM r
  UNION ALL SELECT id, slow, 'server_name', server_name FROM r
  UNION ALL SELECT id, slow, 'script_name', script_name FROM r
  UNION ALL SELECT id, slow, 'tag:' || t.name, t.value FROM (SELECT id, slow, unnest(tags) AS t FROM r) AS a
  UNION ALL SELECT id, slow, 'timer:' || t.name, t.value
    FROM (SELECT id, slow, unnest(t.tags) AS t FROM (SELECT id, slow, unnest(timers) AS t FROM r) AS a) AS b)
SELECT feature, value, count(*)::BIGINT AS requests, (count(*) FILTER (slow))::BIGINT AS slow_requests,
  count(*) * (SELECT count(*) FILTER (slow) / count(*) FROM r) AS expected_slow
FROM (SELECT DISTINCT * FROM f WHERE feature IS NOT NULL AND value IS NOT NULL) AS d
GROUP BY ALL
