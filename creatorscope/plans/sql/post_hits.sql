-- uses: web_search_results
-- Posts with the author derived from the URL slug.
SELECT CASE WHEN slug = '' THEN 'Unknown'
            ELSE array_to_string(list_slice(list_transform(
                     list_filter(string_split(slug, '-'), lambda p: length(p) >= 2 AND NOT regexp_full_match(p, '[0-9]+')),
                     lambda p: upper(p[1]) || lower(p[2:])), 1, 3), ' ') END AS author,
       url, title, snippet, query, query_idx, request_id, position
FROM (
    SELECT *, regexp_extract(url, 'prolink\.example/posts/([a-z0-9\-]+)_', 1) AS slug
    FROM web_search_results WHERE kind = 'posts'
) r
