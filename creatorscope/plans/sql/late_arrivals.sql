SELECT CAST(date_trunc('month', CAST(published_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(published_at) > 30 * 86400000000) AS late_rows,
       max(CAST(trunc((epoch_us(ingested_at) - epoch_us(published_at)) / 86400000000.0) AS BIGINT)) AS max_delay_days
FROM videos GROUP BY 1
