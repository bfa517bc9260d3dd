-- Per due date: repeats, null and blank accounts, invalid and non-canonical ids.
WITH a AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END AS cid FROM installment_audience
), full_rows AS (
  SELECT due_date, count(*) AS n FROM (SELECT DISTINCT due_date, account_id, campaign_id_raw, loaded_at FROM a) GROUP BY due_date
), pair_rows AS (
  SELECT due_date, count(*) AS n FROM (SELECT DISTINCT due_date, account_id, campaign_id_raw FROM a) GROUP BY due_date
)
SELECT a.due_date, count(*) AS rows,
       count(*) - any_value(f.n) AS exact_repeats,
       any_value(p.n) AS distinct_pairs,
       count_if(account_id IS NULL) AS null_accounts,
       count_if(account_id IS NOT NULL AND regexp_replace(account_id, '[\t\n\x0B\f\r\x{85}\p{Z}]+', '', 'g') = '') AS blank_accounts,
       count_if(cid IS NULL) AS invalid_campaigns,
       count_if(cid IS NOT NULL AND CAST(cid AS VARCHAR) <> campaign_id_raw) AS noncanonical_campaigns
FROM a
LEFT JOIN full_rows f ON f.due_date IS NOT DISTINCT FROM a.due_date
LEFT JOIN pair_rows p ON p.due_date IS NOT DISTINCT FROM a.due_date
GROUP BY a.due_date
