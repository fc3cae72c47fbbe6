-- uses: web_search_requests
-- One row per organic result; absent fields are the empty string.
SELECT r.request_id, r.kind, r.query_idx, r.name, r.query, r.requested_at,
       CAST(u.i AS BIGINT) AS position,
       coalesce(json_extract_string(r.arr[u.i + 1], '$.link'), '') AS url,
       coalesce(json_extract_string(r.arr[u.i + 1], '$.title'), '') AS title,
       coalesce(json_extract_string(r.arr[u.i + 1], '$.snippet'), '') AS snippet
FROM web_search_requests r, unnest(range(coalesce(len(r.arr), 0))) AS u(i)
