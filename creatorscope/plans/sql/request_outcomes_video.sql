-- Every distinct topic-search request with whether it is unusable (any quarantine reason).
SELECT DISTINCT ON (request_id) request_id, query_idx, query,
       NOT coalesce(status_code = 200 AND body IS NOT NULL AND json_valid(body)
                    AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                    AND json_type(CASE WHEN json_valid(body) THEN body END, '$.items') = 'ARRAY'
                    AND json_array_length(CASE WHEN json_valid(body) THEN body END, '$.items') > 0, false) AS failed
FROM video_search_log
