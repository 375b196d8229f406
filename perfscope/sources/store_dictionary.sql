-- store_dictionary: reference result in DuckDB SQL over the stored tables.
SELECT id, value, column_name FROM dictionary_entries
