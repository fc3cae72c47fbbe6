-- Latest crawl per URL; ties to the larger page id.
SELECT url, page_id, title, snippet, crawled_at, lang
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, page_id DESC) AS rn FROM web_pages) p
WHERE rn = 1
