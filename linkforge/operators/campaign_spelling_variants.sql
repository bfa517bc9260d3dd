-- Campaigns loaded under several raw spellings, one row per spelling.
WITH v AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END AS campaign_id, campaign_id_raw FROM installment_audience
), t AS (
  SELECT campaign_id, campaign_id_raw, count(*) AS n_rows FROM v WHERE campaign_id IS NOT NULL GROUP BY ALL
)
SELECT campaign_id, campaign_id_raw, n_rows FROM t
WHERE campaign_id IN (SELECT campaign_id FROM t GROUP BY campaign_id HAVING count(*) >= 2)
