-- Brute force: every crawled page against every post query.
WITH q AS (
    SELECT query_idx, query, site, terms,
           list_transform(phrases, lambda p: list_filter(regexp_split_to_array(lower(p), '[^\p{L}\p{Nd}]+'), lambda t: t <> '')) AS ptoks
    FROM topic_queries WHERE platform = 'posts'
), d AS (
    SELECT page_id, url, title, snippet,
           list_filter(regexp_split_to_array(lower(coalesce(title, '') || ' ' || coalesce(snippet, '')), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS toks
    FROM web_pages
), m AS (
    SELECT q.query_idx, q.query, d.page_id, d.url, d.title, d.snippet,
           CAST(len(list_intersect(list_distinct(coalesce(q.terms, [])), d.toks)) AS BIGINT) AS relevance
    FROM q, d
    WHERE (q.site IS NULL OR contains(d.url, q.site))
      AND list_bool_and(list_transform(q.ptoks, lambda p: contains(' ' || array_to_string(d.toks, ' ') || ' ', ' ' || array_to_string(p, ' ') || ' ')))
)
SELECT query_idx, query, position, page_id, url, title, snippet, relevance FROM (
    SELECT *, row_number() OVER (PARTITION BY query_idx ORDER BY relevance DESC, url, page_id) - 1 AS position FROM m
) r WHERE position < 10
