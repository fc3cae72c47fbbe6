-- uses: discover_channels, bridge_profiles
SELECT c.*, p.linkedin_url
FROM (SELECT *, trim(lower(channel_name), {WHITESPACE}) AS name_norm FROM discover_channels) c
LEFT JOIN (SELECT trim(lower(name), {WHITESPACE}) AS name_norm, linkedin_url FROM bridge_profiles) p
       ON c.name_norm = p.name_norm
