-- counter_irate: reference result in DuckDB SQL over the stored tables.
SELECT instance, label, timestamp,
  CASE WHEN value >= pv THEN value - pv ELSE value END / ((us - pus) / 1000000.0) AS irate
FROM (
  SELECT *, lag(us) OVER w AS pus, lag(value) OVER w AS pv
  FROM (SELECT instance, label, timestamp, epoch_us(timestamp) AS us, max(value) AS value FROM metric_samples
    WHERE metric = 'ingest_processed_requests_total' GROUP BY instance, label, timestamp) AS s
  WINDOW w AS (PARTITION BY instance, label ORDER BY us)
) AS x
WHERE pus IS NOT NULL AND us - pus <= 60000000
