-- Every usable statistics response, one row per request, counters read as 0 when absent.
SELECT DISTINCT ON (request_id)
       request_id, channel_id, requested_at,
       coalesce(json_array_length(body, '$.items'), 0) > 0 AS has_item,
       coalesce(TRY_CAST(json_extract_string(body, '$.items[0].statistics.subscriberCount') AS BIGINT), 0) AS subscriber_count,
       coalesce(TRY_CAST(json_extract_string(body, '$.items[0].statistics.videoCount') AS BIGINT), 0) AS video_count,
       coalesce(TRY_CAST(json_extract_string(body, '$.items[0].statistics.viewCount') AS BIGINT), 0) AS channel_views,
       coalesce(lower(json_extract_string(body, '$.items[0].statistics.hiddenSubscriberCount')) = 'true', false) AS hidden_subscribers
FROM channel_stat_log
WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
