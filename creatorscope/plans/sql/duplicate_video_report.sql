SELECT video_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM videos w WHERE w.video_id = v.video_id) d) AS distinct_rows,
       count(DISTINCT title) > 1 AS title_changed, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM videos v GROUP BY video_id HAVING count(*) > 1
