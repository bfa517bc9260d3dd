-- Per campaign and resolved due date: distinct accounts, entries and exits since the previous due date.
WITH cal_t AS (
  SELECT run_date, due_date_raw, regexp_replace(due_date_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM due_calendar
), pick AS (
  SELECT run_date, min(CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(t, '-', 1), TRY_CAST(split_part(t, '-', 2) AS INTEGER), TRY_CAST(split_part(t, '-', 3) AS INTEGER)) AS DATE) END) AS due_date, count(*) AS candidates FROM cal_t GROUP BY run_date
), dues AS (
  SELECT DISTINCT due_date FROM pick WHERE due_date IS NOT NULL
), seq AS (
  SELECT due_date, lag(due_date) OVER (ORDER BY due_date) AS previous_due_date FROM dues
), m AS (
  SELECT DISTINCT a.due_date, CASE WHEN regexp_matches(regexp_replace(a.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(a.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END AS campaign_id, a.account_id
  FROM installment_audience a WHERE a.due_date IN (SELECT due_date FROM dues) AND a.account_id IS NOT NULL
), members AS (
  SELECT * FROM m WHERE campaign_id IS NOT NULL
), keys AS (
  SELECT due_date, campaign_id FROM members
  UNION
  SELECT s.due_date, p.campaign_id FROM members p JOIN seq s ON p.due_date = s.previous_due_date
)
SELECT k.due_date, k.campaign_id, s.previous_due_date,
       (SELECT count(*) FROM members c WHERE c.due_date = k.due_date AND c.campaign_id = k.campaign_id) AS accounts,
       (SELECT count(*) FROM members c WHERE c.due_date = k.due_date AND c.campaign_id = k.campaign_id
          AND NOT EXISTS (SELECT 1 FROM members p WHERE p.due_date = s.previous_due_date
                          AND p.campaign_id = c.campaign_id AND p.account_id = c.account_id)) AS entered,
       (SELECT count(*) FROM members p WHERE p.due_date = s.previous_due_date AND p.campaign_id = k.campaign_id
          AND NOT EXISTS (SELECT 1 FROM members c WHERE c.due_date = k.due_date
                          AND c.campaign_id = p.campaign_id AND c.account_id = p.account_id)) AS "left"
FROM keys k JOIN seq s ON s.due_date = k.due_date
