-- uses: channel_appearances
SELECT * FROM channel_appearances ORDER BY appearances DESC, channel_name, channel_id LIMIT 30
