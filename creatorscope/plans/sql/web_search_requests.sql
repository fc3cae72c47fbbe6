-- Usable web-search requests, one row each, with their organic results.
SELECT DISTINCT ON (request_id) request_id, kind, query_idx, name, query, requested_at,
       CASE WHEN json_type(body, '$.organic_results') = 'ARRAY'
            THEN CAST(json_extract(body, '$.organic_results') AS JSON[]) END AS arr
FROM web_search_log
WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
