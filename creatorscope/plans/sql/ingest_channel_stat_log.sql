-- uses: latest_channel_stats
SELECT * FROM latest_channel_stats
