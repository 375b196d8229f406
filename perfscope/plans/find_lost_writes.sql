-- find_lost_writes: reference result in DuckDB SQL over the stored tables.
WITH s AS (
  SELECT instance, timestamp, max(value) FILTER (metric = 'ingest_processed_requests_total' AND label = '') AS c,
    max(value) FILTER (metric = 'store_table_rows' AND label = 'requests') AS n
  FROM metric_samples WHERE NOT isnan(value) GROUP BY ALL HAVING c IS NOT NULL AND n IS NOT NULL),
p AS (
  SELECT *, lag(timestamp) OVER w AS start_time, lag(n) OVER w AS last_n,
    CASE WHEN c >= lag(c) OVER w THEN c - lag(c) OVER w ELSE c END AS processed
  FROM s WINDOW w AS (PARTITION BY instance ORDER BY timestamp)),
m AS (
  SELECT *, sum(CASE WHEN n >= last_n THEN processed - (n - last_n) ELSE 0 END) OVER (PARTITION BY instance ORDER BY timestamp) AS missing
  FROM p),
l AS (
  SELECT *, min(missing) OVER (PARTITION BY instance ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS lost_so_far
  FROM m),
d AS (SELECT *, lost_so_far - lag(lost_so_far) OVER (PARTITION BY instance ORDER BY timestamp) AS lost FROM l)
SELECT instance, start_time, timestamp AS end_time, processed, lost FROM d WHERE lost >= 1
