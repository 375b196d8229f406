-- tag_name_counts: reference result in DuckDB SQL over the stored tables.
SELECT t.name AS name, count(DISTINCT rid)::BIGINT AS requests, count(*)::BIGINT AS occurrences,
  count(DISTINCT t.value)::BIGINT AS distinct_values
FROM (SELECT row_number() OVER () AS rid, unnest(tags) AS t FROM requests) AS e
GROUP BY t.name
