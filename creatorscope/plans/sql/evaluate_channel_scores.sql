-- uses: channel_scores
-- Brute force: every pair of an approved and a rejected channel.
WITH verdict AS (
    SELECT channel_id, arg_max(judgement, (judged_at, judgement_id)) AS judgement
    FROM channel_judgements WHERE judgement IN (0, 1) GROUP BY 1
), scored AS (
    SELECT channel_id, judgement, max(freq_norm) AS freq_norm, max(recency) AS recency, max(cadence_score) AS cadence_score,
           max(engagement_score) AS engagement_score, max(final_score) AS final_score
    FROM channel_scores JOIN verdict USING (channel_id) GROUP BY 1, 2
), long AS (
    UNPIVOT scored ON freq_norm, recency, cadence_score, engagement_score, final_score INTO NAME measure VALUE x
), pairs AS (
    SELECT a.measure, avg(CASE WHEN a.x > r.x THEN 1.0e0 WHEN a.x = r.x THEN 0.5e0 ELSE 0.0e0 END) AS agreement
    FROM long a JOIN long r ON a.measure = r.measure AND a.judgement = 1 AND r.judgement = 0 GROUP BY 1
)
SELECT m.measure, (SELECT count(*) FROM scored WHERE judgement = 1) AS approved,
       (SELECT count(*) FROM scored WHERE judgement = 0) AS rejected, agreement
FROM (VALUES ('freq_norm'), ('recency'), ('cadence_score'), ('engagement_score'), ('final_score')) m(measure) LEFT JOIN pairs USING (measure)
