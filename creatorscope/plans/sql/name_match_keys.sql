-- uses: post_hits
SELECT source, name, trim(lower(name), {WHITESPACE}) AS name_norm FROM (
    SELECT DISTINCT 'channel' AS source, channel_title AS name FROM videos
    UNION SELECT DISTINCT 'profile', name FROM web_search_log WHERE kind = 'profile'
    UNION SELECT DISTINCT 'author', author FROM post_hits
) n WHERE name IS NOT NULL
