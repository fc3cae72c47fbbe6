-- uses: request_outcomes_video, video_search_hits
SELECT r.query_idx, r.query, r.requests, r.failed,
       coalesce(h.hits, 0) AS hits, coalesce(h.distinct_videos, 0) AS distinct_videos,
       coalesce(h.distinct_channels, 0) AS distinct_channels
FROM (SELECT query_idx, arg_min(query, request_id) AS query, count(*) AS requests, count(*) FILTER (WHERE failed) AS failed
      FROM request_outcomes_video GROUP BY query_idx) r
LEFT JOIN (SELECT query_idx, count(*) AS hits, count(DISTINCT video_id) AS distinct_videos,
                  count(DISTINCT channel_id) AS distinct_channels
           FROM video_search_hits GROUP BY query_idx) h ON r.query_idx = h.query_idx
