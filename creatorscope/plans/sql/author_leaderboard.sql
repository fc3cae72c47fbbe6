-- uses: discover_authors
SELECT author, appearances, sample FROM discover_authors ORDER BY appearances DESC, author LIMIT 15
