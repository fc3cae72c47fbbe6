-- uses: post_hits
-- Brute force: every month start against every post seen before it.
SELECT CAST(m AS DATE) AS as_of, row_number() OVER (PARTITION BY m ORDER BY count(*) DESC, author) AS rank, author, count(*) AS appearances
FROM post_hits
JOIN (SELECT DISTINCT request_id, requested_at AT TIME ZONE 'UTC' AS seen FROM web_search_log) r USING (request_id),
     range(TIMESTAMP '2023-02-01', TIMESTAMP '2026-07-02', INTERVAL 1 MONTH) t(m)
WHERE seen < m
GROUP BY m, author
