-- uses: web_search_requests, web_search_results
SELECT l.name, b.url AS linkedin_url, coalesce(b.snippet, '') AS snippet, b.position, l.request_id
FROM (
    SELECT name, request_id FROM (
        SELECT name, request_id, row_number() OVER (PARTITION BY name ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM web_search_requests WHERE kind = 'profile'
    ) q WHERE rn = 1
) l
LEFT JOIN (
    SELECT request_id, position, url, snippet FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY position) AS rn
        FROM web_search_results
        WHERE kind = 'profile' AND position < 3 AND contains(url, 'prolink.example/in/')
    ) r WHERE rn = 1
) b ON l.request_id = b.request_id
