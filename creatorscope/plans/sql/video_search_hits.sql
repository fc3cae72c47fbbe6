-- Topic-search hits: one row per returned item with a video id, per usable request.
SELECT request_id, query_idx, query, requested_at, position, video_id, channel_id, channel_name, video_title, published_at
FROM (
    SELECT r.request_id, r.query_idx, r.query, r.requested_at,
           CAST(u.i AS BIGINT) AS position,
           json_extract_string(r.arr[u.i + 1], '$.id.videoId') AS video_id,
           json_extract_string(r.arr[u.i + 1], '$.snippet.channelId') AS channel_id,
           json_extract_string(r.arr[u.i + 1], '$.snippet.channelTitle') AS channel_name,
           json_extract_string(r.arr[u.i + 1], '$.snippet.title') AS video_title,
           TRY_CAST(substr(json_extract_string(r.arr[u.i + 1], '$.snippet.publishedAt'), 1, 10) AS DATE) AS published_at
    FROM (
        SELECT DISTINCT ON (request_id) request_id, query_idx, query, requested_at,
               CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN CAST(json_extract(body, '$.items') AS JSON[]) END AS arr
        FROM video_search_log
        WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    ) r, unnest(range(coalesce(len(r.arr), 0))) AS u(i)
) h
WHERE video_id IS NOT NULL
