-- uses: discover_channels_unlimited, first_profile_match, discover_authors
SELECT channel_name, channel_id, final_score, name_norm, linkedin_url, li_post_appearances, has_linkedin,
       cross_source_bonus, final_score + cross_source_bonus AS combined_score
FROM (
    SELECT *, CAST(has_linkedin AS DOUBLE) * 0.1e0 + CAST(li_post_appearances > 0 AS INTEGER) * 0.1e0 AS cross_source_bonus
    FROM (
        SELECT c.channel_name, c.channel_id, c.final_score, c.name_norm, p.linkedin_url,
               coalesce(a.appearances, 0) AS li_post_appearances,
               CAST(p.linkedin_url IS NOT NULL AS BIGINT) AS has_linkedin
        FROM (SELECT *, trim(lower(channel_name), {WHITESPACE}) AS name_norm FROM discover_channels_unlimited) c
        LEFT JOIN (SELECT trim(lower(name), {WHITESPACE}) AS name_norm, linkedin_url FROM first_profile_match) p
               ON c.name_norm = p.name_norm
        LEFT JOIN (SELECT trim(lower(author), {WHITESPACE}) AS name_norm, appearances FROM discover_authors) a
               ON c.name_norm = a.name_norm
    ) x
) y
ORDER BY combined_score DESC, channel_name, channel_id, linkedin_url NULLS LAST, li_post_appearances
