-- Accounts shared by each campaign pair per run date (brute-force self-join).
WITH cal_t AS (
  SELECT run_date, due_date_raw, regexp_replace(due_date_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM due_calendar
), pick AS (
  SELECT run_date, min(CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(t, '-', 1), TRY_CAST(split_part(t, '-', 2) AS INTEGER), TRY_CAST(split_part(t, '-', 3) AS INTEGER)) AS DATE) END) AS due_date, count(*) AS candidates FROM cal_t GROUP BY run_date
), runs AS (
  SELECT run_date, due_date FROM pick WHERE due_date IS NOT NULL
), due_pairs AS (
  SELECT DISTINCT a.due_date, a.account_id, a.campaign_id_raw
  FROM installment_audience a WHERE a.due_date IN (SELECT due_date FROM runs)
), snapall AS (
  SELECT r.run_date, r.due_date, p.account_id, CASE WHEN regexp_matches(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END AS campaign_id
  FROM due_pairs p JOIN runs r ON r.due_date = p.due_date
  WHERE CASE WHEN regexp_matches(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END IS NOT NULL
), s AS (
  SELECT DISTINCT run_date, account_id, campaign_id FROM snapall WHERE account_id IS NOT NULL
)
SELECT a.run_date, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_accounts
FROM s a JOIN s b ON a.run_date = b.run_date AND a.account_id = b.account_id AND a.campaign_id < b.campaign_id
GROUP BY ALL
