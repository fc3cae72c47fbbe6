-- uses: video_search_hits
SELECT * FROM video_search_hits
