-- uses: post_hits
SELECT author, count(url) AS appearances,
       coalesce(string_agg(title, ' | ' ORDER BY query_idx, request_id, position) FILTER (WHERE rn <= 2), '') AS sample
FROM (SELECT *, row_number() OVER (PARTITION BY author ORDER BY query_idx, request_id, position) AS rn FROM post_hits) p
GROUP BY author
ORDER BY appearances DESC, author
