-- explode_timers: reference result in DuckDB SQL over the stored tables.
SELECT hostname, server_name, script_name, schema, status, timestamp, (i - 1)::INT AS position,
  timers[i].hit_count AS hit_count, timers[i].value AS value, timers[i].utime AS utime, timers[i].stime AS stime, timers[i].tags AS tags
FROM (SELECT *, unnest(range(1, len(timers) + 1)) AS i FROM requests) AS e
