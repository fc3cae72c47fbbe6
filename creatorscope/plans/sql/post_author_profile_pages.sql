-- uses: post_hits, upsert_web_pages
SELECT p.slug, p.author, w.profile_url, p.posts
FROM (SELECT regexp_extract(url, 'prolink\.example/posts/([a-z0-9\-]+)_', 1) AS slug, min(author) AS author, count(*) AS posts
      FROM post_hits GROUP BY 1) p
JOIN (SELECT DISTINCT regexp_extract(url, 'prolink\.example/in/([^/?]*)', 1) AS slug, url AS profile_url
      FROM upsert_web_pages WHERE contains(url, 'prolink.example/in/')) w ON p.slug = w.slug
WHERE p.slug <> ''
