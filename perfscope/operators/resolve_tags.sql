-- resolve_tags: reference result in DuckDB SQL over the stored tables.
SELECT hostname, script_name, received_at,
  CASE WHEN len(tag_name) = len(tag_value) THEN list_transform(list_sort(list_transform(range(1, len(tag_name) + 1),
    lambda i: {'name': dictionary[tag_name[i] + 1], 'pos': i, 'value': dictionary[tag_value[i] + 1]})),
    lambda p: {'name': p.name, 'value': p.value}) ELSE [] END AS tags
FROM wire_records
WHERE (CASE WHEN (len(tag_name) = len(tag_value) AND (len(list_filter(tag_name, lambda i: i >= len(dictionary))) > 0 OR len(list_filter(tag_value, lambda i: i >= len(dictionary))) > 0))
    OR (len(timer_tag_name) = len(timer_tag_value) AND (len(list_filter(timer_tag_name, lambda i: i >= len(dictionary))) > 0 OR len(list_filter(timer_tag_value, lambda i: i >= len(dictionary))) > 0)) THEN 'bad_dictionary_index'
  WHEN len(timer_tag_name) = len(timer_tag_value) AND coalesce(list_sum(timer_tag_count), 0) > len(timer_tag_name) THEN 'bad_timer_tag_count'
  WHEN len(timer_hit_count) <> len(timer_tag_count) THEN 'bad_timer_hit_count' END) IS NULL
