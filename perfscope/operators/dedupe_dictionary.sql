-- dedupe_dictionary: reference result in DuckDB SQL over the stored tables.
SELECT column_name, id, max(value) AS value
FROM dictionary_entries
GROUP BY column_name, id
