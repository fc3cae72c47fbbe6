-- uses: upsert_video_catalog
-- Brute force: every catalogue video against every video query.
WITH q AS (
    SELECT query_idx, query, published_after, terms,
           list_transform(phrases, lambda p: list_filter(regexp_split_to_array(lower(p), '[^\p{L}\p{Nd}]+'), lambda t: t <> '')) AS ptoks
    FROM topic_queries WHERE platform = 'video'
), v AS (
    SELECT video_id, channel_id, channel_title, title, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS pub,
           list_filter(regexp_split_to_array(lower(title), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS toks
    FROM upsert_video_catalog
), m AS (
    SELECT q.query_idx, q.query, v.video_id, v.channel_id, v.channel_title AS channel_name, v.title AS video_title,
           v.pub AS published_at, CAST(len(list_intersect(list_distinct(coalesce(q.terms, [])), v.toks)) AS BIGINT) AS relevance
    FROM q, v
    WHERE (q.published_after IS NULL OR v.pub >= q.published_after)
      AND list_bool_and(list_transform(q.ptoks, lambda p: contains(' ' || array_to_string(v.toks, ' ') || ' ', ' ' || array_to_string(p, ' ') || ' ')))
)
SELECT query_idx, query, position, video_id, channel_id, channel_name, video_title, published_at, relevance FROM (
    SELECT *, row_number() OVER (PARTITION BY query_idx ORDER BY relevance DESC, video_id) - 1 AS position FROM m
) r WHERE position < 15
