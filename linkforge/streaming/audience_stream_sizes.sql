-- Distinct valid pairs per due date and campaign once all rows arrived.
WITH v AS (
  SELECT DISTINCT due_date, account_id, campaign_id_raw, CASE WHEN regexp_matches(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END AS campaign_id
  FROM installment_audience WHERE due_date IS NOT NULL
)
SELECT due_date, campaign_id, count(*) AS n_pairs FROM v WHERE campaign_id IS NOT NULL GROUP BY due_date, campaign_id
