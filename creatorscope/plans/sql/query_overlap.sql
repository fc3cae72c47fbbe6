-- uses: video_search_hits
WITH qc AS (SELECT DISTINCT query_idx, channel_id FROM video_search_hits WHERE channel_id IS NOT NULL),
     sz AS (SELECT query_idx, count(*) AS n FROM qc GROUP BY query_idx)
SELECT a.query_idx AS q1, b.query_idx AS q2, coalesce(s.shared, 0) AS shared,
       coalesce(s.shared, 0) / CAST(a.n + b.n - coalesce(s.shared, 0) AS DOUBLE) AS jaccard
FROM sz a JOIN sz b ON a.query_idx < b.query_idx
LEFT JOIN (SELECT x.query_idx AS q1, y.query_idx AS q2, count(*) AS shared
           FROM qc x JOIN qc y ON x.channel_id = y.channel_id AND x.query_idx < y.query_idx GROUP BY 1, 2) s
       ON s.q1 = a.query_idx AND s.q2 = b.query_idx
