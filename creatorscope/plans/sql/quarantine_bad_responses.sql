-- Every unusable request of the three logs with the first reason that applies.
SELECT DISTINCT source, request_id, status_code, reason FROM (
    SELECT 'video_search_log' AS source, request_id, status_code,
           CASE WHEN status_code <> 200 THEN 'status'
                WHEN body IS NULL THEN 'null_body'
                WHEN NOT (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN 'unparsable'
                WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.items') = 'ARRAY' AND json_array_length(CASE WHEN json_valid(body) THEN body END, '$.items') > 0, false) = false THEN 'empty'
           END AS reason
    FROM video_search_log
    UNION ALL
    SELECT 'channel_stat_log', request_id, status_code,
           CASE WHEN status_code <> 200 THEN 'status'
                WHEN body IS NULL THEN 'null_body'
                WHEN NOT (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN 'unparsable'
                WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.items') = 'ARRAY' AND json_array_length(CASE WHEN json_valid(body) THEN body END, '$.items') > 0, false) = false THEN 'empty'
           END
    FROM channel_stat_log
    UNION ALL
    SELECT 'web_search_log', request_id, status_code,
           CASE WHEN status_code <> 200 THEN 'status'
                WHEN body IS NULL THEN 'null_body'
                WHEN NOT (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN 'unparsable'
                WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.organic_results') = 'ARRAY' AND json_array_length(CASE WHEN json_valid(body) THEN body END, '$.organic_results') > 0, false) = false THEN 'empty'
           END
    FROM web_search_log
) q
WHERE reason IS NOT NULL
