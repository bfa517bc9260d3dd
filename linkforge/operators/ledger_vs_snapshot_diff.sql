-- Links of the ledger's latest run present on one side only.
WITH cal_t AS (
  SELECT run_date, due_date_raw, regexp_replace(due_date_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM due_calendar
), pick AS (
  SELECT run_date, min(CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(t, '-', 1), TRY_CAST(split_part(t, '-', 2) AS INTEGER), TRY_CAST(split_part(t, '-', 3) AS INTEGER)) AS DATE) END) AS due_date, count(*) AS candidates FROM cal_t GROUP BY run_date
), x AS (SELECT max(run_id) AS run_id FROM ledger_history), r AS (
  SELECT p.run_date, p.due_date FROM pick p
  WHERE p.run_date = (SELECT min(run_date) FROM ledger_history WHERE run_id = (SELECT run_id FROM x)) AND p.due_date IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.account_id, a.campaign_id_raw FROM installment_audience a JOIN r ON a.due_date = r.due_date
), snap AS (
  SELECT r.run_date, r.due_date, p.account_id, CASE WHEN regexp_matches(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END AS campaign_id
  FROM pairs p CROSS JOIN r
  WHERE CASE WHEN regexp_matches(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END IS NOT NULL
), l AS (
  SELECT DISTINCT campaign_id, account_id FROM ledger_history WHERE run_id = (SELECT run_id FROM x)
), a AS (
  SELECT DISTINCT campaign_id, account_id FROM snap WHERE account_id IS NOT NULL
)
SELECT 'missing_in_ledger' AS side, campaign_id, account_id FROM (SELECT * FROM a EXCEPT SELECT * FROM l)
UNION ALL
SELECT 'extra_in_ledger', campaign_id, account_id FROM (SELECT * FROM l EXCEPT SELECT * FROM a)
