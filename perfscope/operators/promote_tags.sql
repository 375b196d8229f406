-- promote_tags: reference result in DuckDB SQL over the stored tables.
SELECT *, coalesce(list_filter(tags, lambda x: x.name = 'OS')[1].value, '') AS os, coalesce(list_filter(tags, lambda x: x.name = 'Device')[1].value, '') AS device, coalesce(list_filter(tags, lambda x: x.name = 'Browser')[1].value, '') AS browser
FROM requests
