-- uses: join_profiles, discover_authors
SELECT m.*, a.appearances AS li_post_appearances
FROM join_profiles m
LEFT JOIN (SELECT trim(lower(author), {WHITESPACE}) AS name_norm, appearances FROM discover_authors) a
       ON m.name_norm = a.name_norm
