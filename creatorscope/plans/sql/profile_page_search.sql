-- uses: upsert_web_pages
-- Brute force: every channel title against every profile page.
WITH n AS (
    SELECT name, list_filter(regexp_split_to_array(lower(name), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS toks
    FROM (SELECT DISTINCT channel_title AS name FROM videos) v
), d AS (
    SELECT *, list_filter(regexp_split_to_array(lower(coalesce(title, '') || ' ' || coalesce(snippet, '')), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS page
    FROM upsert_web_pages WHERE contains(url, 'prolink.example/in')
)
SELECT name, position, page_id, url, title, snippet, relevance FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY relevance DESC, url) - 1 AS position FROM (
        SELECT *, CAST(len(list_intersect(['fermentation', 'food', 'content'], page)) AS BIGINT) AS relevance
        FROM n, d
        WHERE len(toks) > 0 AND contains(' ' || array_to_string(page, ' ') || ' ', ' ' || array_to_string(toks, ' ') || ' ')
    ) m
) r WHERE position < 3
