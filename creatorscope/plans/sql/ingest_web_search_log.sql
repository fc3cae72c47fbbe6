-- uses: web_search_results
SELECT * FROM web_search_results
