-- gauge_sum_by: reference result in DuckDB SQL over the stored tables.
SELECT step AS timestamp, label, sum(value)::DOUBLE AS value
FROM (
  SELECT instance, label, step, max(value) FILTER (WHERE timestamp = last_ts) AS value
  FROM (
    SELECT *, make_timestamptz(epoch_us(timestamp) // 15000000 * 15000000) AS step, max(timestamp) OVER (PARTITION BY instance, label, make_timestamptz(epoch_us(timestamp) // 15000000 * 15000000)) AS last_ts
    FROM metric_samples WHERE metric = 'store_table_rows'
  ) AS s
  GROUP BY instance, label, step
) AS latest
GROUP BY step, label
