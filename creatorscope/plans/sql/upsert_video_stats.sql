-- Latest snapshot per video; ties to larger view, like, comment counts, NULL lowest.
SELECT video_id, channel_id, captured_at, view_count, like_count, comment_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY captured_at DESC, view_count DESC NULLS LAST,
                                 like_count DESC NULLS LAST, comment_count DESC NULLS LAST, channel_id DESC) AS rn
    FROM video_stats
) s
WHERE rn = 1
