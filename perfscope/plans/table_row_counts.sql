-- table_row_counts: reference result in DuckDB SQL over the stored tables.
SELECT 'requests' AS "table", count(*)::BIGINT AS rows FROM requests
UNION ALL
SELECT 'packets' AS "table", count(*)::BIGINT AS rows FROM packets
UNION ALL
SELECT 'wire_records' AS "table", count(*)::BIGINT AS rows FROM wire_records
UNION ALL
SELECT 'metric_samples' AS "table", count(*)::BIGINT AS rows FROM metric_samples
