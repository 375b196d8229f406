-- error_counts_by_script: reference result in DuckDB SQL over the stored tables.
SELECT
  script_name,
  count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE status > 400)::BIGINT AS errors,
  (count(*) FILTER (WHERE status > 400))::DOUBLE / count(*) AS error_share
FROM requests
GROUP BY script_name
