-- uses: video_search_hits
-- Per (channel_name, channel_id): hits, newest hit date, first three titles, distinct queries.
SELECT channel_name, channel_id,
       count(video_id) AS appearances,
       max(published_at) AS latest_video,
       coalesce(string_agg(video_title, ' | ' ORDER BY query_idx, request_id, position) FILTER (WHERE rn <= 3), '') AS sample_titles,
       array_to_string(list_sort(list_distinct(list(query))), ', ') AS matched_queries
FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_name, channel_id ORDER BY query_idx, request_id, position) AS rn
    FROM video_search_hits
    WHERE channel_name IS NOT NULL AND channel_id IS NOT NULL
) h
GROUP BY channel_name, channel_id
