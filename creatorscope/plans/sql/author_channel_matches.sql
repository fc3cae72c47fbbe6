-- uses: discover_authors
SELECT DISTINCT a.author, v.channel_id, a.appearances
FROM discover_authors a
JOIN (SELECT DISTINCT channel_id, trim(lower(channel_title), {WHITESPACE}) AS name_norm FROM videos) v
  ON trim(lower(a.author), {WHITESPACE}) = v.name_norm
WHERE a.author NOT IN ('Unknown', '')
