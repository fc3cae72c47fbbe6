-- uses: bridge_profiles
SELECT count(*) AS candidates, count(linkedin_url) AS with_link, count(DISTINCT linkedin_url) AS distinct_links,
       CASE WHEN count(*) = 0 THEN 0.0e0 ELSE count(linkedin_url) / CAST(count(*) AS DOUBLE) END AS share
FROM bridge_profiles
