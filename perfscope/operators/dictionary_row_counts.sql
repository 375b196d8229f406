-- dictionary_row_counts: reference result in DuckDB SQL over the stored tables.
SELECT column_name, count(*)::BIGINT AS rows
FROM dictionary_entries
GROUP BY column_name
