-- Audience rows of the latest resolvable run date's due date.
WITH cal_t AS (
  SELECT run_date, due_date_raw, regexp_replace(due_date_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM due_calendar
), pick AS (
  SELECT run_date, min(CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(t, '-', 1), TRY_CAST(split_part(t, '-', 2) AS INTEGER), TRY_CAST(split_part(t, '-', 3) AS INTEGER)) AS DATE) END) AS due_date, count(*) AS candidates FROM cal_t GROUP BY run_date
), r AS (
  SELECT run_date, due_date FROM pick
  WHERE run_date = (SELECT max(run_date) FROM pick WHERE due_date IS NOT NULL)
)
SELECT account_id, campaign_id_raw FROM installment_audience WHERE due_date = (SELECT due_date FROM r)
