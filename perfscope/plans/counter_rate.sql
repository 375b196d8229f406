-- counter_rate: reference result in DuckDB SQL over the stored tables.
SELECT instance, label, timestamp, (sum_inc - coalesce(first_inc, 0)) / ((us - first_us) / 1000000.0) AS rate
FROM (
  SELECT *, count(*) OVER f AS n, first(us) OVER f AS first_us, first(inc) OVER f AS first_inc, sum(coalesce(inc, 0)) OVER f AS sum_inc
  FROM (
    SELECT *, CASE WHEN value >= lag(value) OVER o THEN value - lag(value) OVER o ELSE CASE WHEN lag(value) OVER o IS NULL THEN NULL ELSE value END END AS inc
    FROM (SELECT instance, label, timestamp, epoch_us(timestamp) AS us, max(value) AS value FROM metric_samples
    WHERE metric = 'ingest_processed_requests_total' GROUP BY instance, label, timestamp) AS s
    WINDOW o AS (PARTITION BY instance, label ORDER BY us)
  ) AS i
  WINDOW f AS (PARTITION BY instance, label ORDER BY us RANGE BETWEEN 30000000 PRECEDING AND CURRENT ROW)
) AS x
WHERE n >= 2
