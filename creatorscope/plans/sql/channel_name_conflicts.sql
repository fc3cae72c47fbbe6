SELECT 'id' AS kind, channel_id AS key_value, count(DISTINCT channel_title) AS n_distinct, count(*) AS n_rows
FROM videos GROUP BY channel_id HAVING count(DISTINCT channel_title) > 1
UNION ALL
SELECT 'name', trim(lower(channel_title), {WHITESPACE}), count(DISTINCT channel_id), count(*)
FROM videos GROUP BY 2 HAVING count(DISTINCT channel_id) > 1
