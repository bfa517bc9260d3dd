-- Campaigns holding at least 1% of valid audience rows (exact counts).
WITH v AS (SELECT CASE WHEN regexp_matches(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END AS campaign_id FROM installment_audience),
c AS (SELECT campaign_id, count(*) AS est_rows FROM v WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
SELECT campaign_id, est_rows FROM c WHERE est_rows >= 0.01 * (SELECT sum(est_rows) FROM c)
