-- list_hostnames: reference result in DuckDB SQL over the stored tables.
SELECT DISTINCT value FROM dictionary_entries WHERE column_name = 'Hostname'
