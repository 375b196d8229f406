-- lookup_names: reference result in DuckDB SQL over the stored tables.
SELECT s.script_name, CASE WHEN d.value IS NULL THEN '' ELSE s.script_name END AS name
FROM (SELECT DISTINCT script_name FROM requests) AS s
LEFT JOIN (SELECT DISTINCT value FROM dictionary_entries) AS d ON d.value = s.script_name
