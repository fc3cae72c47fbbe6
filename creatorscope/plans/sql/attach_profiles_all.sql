-- uses: discover_channels_unlimited, first_profile_match
SELECT r.rank, r.name, m.linkedin_url, CASE WHEN m.linkedin_url IS NULL THEN '' ELSE m.snippet END AS snippet
FROM (
    SELECT channel_name AS name,
           row_number() OVER (
               ORDER BY final_score DESC, channel_name ASC NULLS FIRST, channel_id ASC NULLS FIRST
           ) - 1 AS rank
    FROM discover_channels_unlimited
) r
LEFT JOIN first_profile_match m ON r.name = m.name
ORDER BY r.rank
