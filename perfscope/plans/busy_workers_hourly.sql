-- busy_workers_hourly: reference result in DuckDB SQL over the stored tables.
WITH r AS (
  SELECT hostname, epoch_us(timestamp) / 1e6 AS ends, request_time::DOUBLE AS busy,
    (SELECT min(epoch_us(timestamp)) / 1e6 FROM requests) AS first
  FROM requests WHERE request_time > 0 AND NOT isnan(request_time)),
m AS (
  SELECT *, unnest(range(floor(greatest(ends - busy, first) / 60)::BIGINT, floor(ends / 60)::BIGINT + 1)) AS minute FROM r),
p AS (
  SELECT hostname, minute, sum(least(0, (minute + 1) * 60 - ends) - greatest(-busy, minute * 60 - ends, first - ends)) AS busy
  FROM m WHERE least(0, (minute + 1) * 60 - ends) > greatest(-busy, minute * 60 - ends, first - ends) GROUP BY ALL)
SELECT hostname, make_timestamptz((minute // 60) * 3600000000) AS timestamp, sum(busy) / 3600 AS busy_avg, max(busy) / 60 AS busy_peak
FROM p GROUP BY ALL
