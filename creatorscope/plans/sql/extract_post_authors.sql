-- uses: post_hits
SELECT request_id, position, url, author FROM post_hits
