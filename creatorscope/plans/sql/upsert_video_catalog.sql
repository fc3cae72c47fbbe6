-- Latest ingested version per video; ties to the greatest title, then channel title.
SELECT video_id, channel_id, channel_title, title, description, published_at, duration_s, tags, default_lang, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ingested_at DESC, title DESC, channel_title DESC,
                                 channel_id DESC, description DESC NULLS LAST, published_at DESC NULLS LAST,
                                 duration_s DESC NULLS LAST, tags DESC NULLS LAST, default_lang DESC NULLS LAST) AS rn
    FROM videos
) v
WHERE rn = 1
