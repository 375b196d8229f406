-- store_requests: reference result in DuckDB SQL over the stored tables.
SELECT *, (year(timestamp AT TIME ZONE 'UTC') * 100 + month(timestamp AT TIME ZONE 'UTC'))::INT AS month
FROM requests
