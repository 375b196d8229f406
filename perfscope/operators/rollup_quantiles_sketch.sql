-- rollup_quantiles_sketch: reference result in DuckDB SQL over the stored tables.
SELECT script_name, 'request_time' AS measure, quantile_cont(request_time::DOUBLE, 0.9) AS p90, quantile_cont(request_time::DOUBLE, 0.95) AS p95, quantile_cont(request_time::DOUBLE, 0.99) AS p99
FROM requests GROUP BY script_name
UNION ALL
SELECT script_name, 'document_size' AS measure, quantile_cont(document_size::DOUBLE, 0.9) AS p90, quantile_cont(document_size::DOUBLE, 0.95) AS p95, quantile_cont(document_size::DOUBLE, 0.99) AS p99
FROM requests GROUP BY script_name
UNION ALL
SELECT script_name, 'memory_peak' AS measure, quantile_cont(memory_peak::DOUBLE, 0.9) AS p90, quantile_cont(memory_peak::DOUBLE, 0.95) AS p95, quantile_cont(memory_peak::DOUBLE, 0.99) AS p99
FROM requests GROUP BY script_name
UNION ALL
SELECT script_name, 'memory_footprint' AS measure, quantile_cont(memory_footprint::DOUBLE, 0.9) AS p90, quantile_cont(memory_footprint::DOUBLE, 0.95) AS p95, quantile_cont(memory_footprint::DOUBLE, 0.99) AS p99
FROM requests GROUP BY script_name
UNION ALL
SELECT script_name, 'utime' AS measure, quantile_cont(utime::DOUBLE, 0.9) AS p90, quantile_cont(utime::DOUBLE, 0.95) AS p95, quantile_cont(utime::DOUBLE, 0.99) AS p99
FROM requests GROUP BY script_name
UNION ALL
SELECT script_name, 'stime' AS measure, quantile_cont(stime::DOUBLE, 0.9) AS p90, quantile_cont(stime::DOUBLE, 0.95) AS p95, quantile_cont(stime::DOUBLE, 0.99) AS p99
FROM requests GROUP BY script_name
