-- uses: discover_channels
SELECT row_number() OVER (ORDER BY final_score DESC, channel_name, channel_id) AS rank,
       channel_name AS name, channel_id
FROM discover_channels ORDER BY final_score DESC, channel_name, channel_id LIMIT 25
