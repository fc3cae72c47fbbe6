-- uses: web_search_results
SELECT request_id, name, position, url, snippet FROM web_search_results
WHERE kind = 'profile' AND contains(url, 'prolink.example/in/')
