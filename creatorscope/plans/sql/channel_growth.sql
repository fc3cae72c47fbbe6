-- uses: channel_stat_responses
SELECT channel_id, count(*) AS responses,
       arg_min(subscriber_count, (requested_at, request_id)) AS first_subscribers,
       arg_max(subscriber_count, (requested_at, request_id)) AS last_subscribers,
       arg_max(subscriber_count, (requested_at, request_id)) - arg_min(subscriber_count, (requested_at, request_id)) AS growth,
       CAST(floor((epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 86400000000.0) AS BIGINT) AS days
FROM channel_stat_responses GROUP BY channel_id
