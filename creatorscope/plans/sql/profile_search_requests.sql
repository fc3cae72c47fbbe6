-- uses: bridge_candidates
SELECT rank - 1 AS rank, name, 'site:prolink.example/in "' || name || '" fermentation food content' AS query
FROM bridge_candidates
