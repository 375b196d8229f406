-- wire_rejects: reference result in DuckDB SQL over the stored tables.
SELECT reason, count(*)::BIGINT AS rows
FROM (SELECT CASE WHEN (len(tag_name) = len(tag_value) AND (len(list_filter(tag_name, lambda i: i >= len(dictionary))) > 0 OR len(list_filter(tag_value, lambda i: i >= len(dictionary))) > 0))
    OR (len(timer_tag_name) = len(timer_tag_value) AND (len(list_filter(timer_tag_name, lambda i: i >= len(dictionary))) > 0 OR len(list_filter(timer_tag_value, lambda i: i >= len(dictionary))) > 0)) THEN 'bad_dictionary_index'
  WHEN len(timer_tag_name) = len(timer_tag_value) AND coalesce(list_sum(timer_tag_count), 0) > len(timer_tag_name) THEN 'bad_timer_tag_count'
  WHEN len(timer_hit_count) <> len(timer_tag_count) THEN 'bad_timer_hit_count' END AS reason FROM wire_records) AS w
WHERE reason IS NOT NULL
GROUP BY reason
