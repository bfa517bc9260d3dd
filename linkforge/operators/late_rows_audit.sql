-- Per resolved run date: rows of its due date that landed after the run date ended.
WITH cal_t AS (
  SELECT run_date, due_date_raw, regexp_replace(due_date_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM due_calendar
), pick AS (
  SELECT run_date, min(CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(t, '-', 1), TRY_CAST(split_part(t, '-', 2) AS INTEGER), TRY_CAST(split_part(t, '-', 3) AS INTEGER)) AS DATE) END) AS due_date, count(*) AS candidates FROM cal_t GROUP BY run_date
), runs AS (
  SELECT run_date, due_date, timezone('America/Sao_Paulo', CAST(run_date + 1 AS TIMESTAMP)) AS cutoff FROM pick WHERE due_date IS NOT NULL
), rows_ AS (
  SELECT r.run_date, r.due_date, r.cutoff, a.account_id, a.campaign_id_raw, a.loaded_at
  FROM installment_audience a JOIN runs r ON a.due_date = r.due_date
), pairs AS (
  SELECT run_date, account_id, campaign_id_raw, min(loaded_at) >= any_value(cutoff) AS late_only
  FROM rows_ GROUP BY run_date, account_id, campaign_id_raw
)
SELECT run_date, any_value(due_date) AS due_date, count(*) AS rows, count_if(loaded_at >= cutoff) AS late_rows,
       (SELECT count_if(late_only) FROM pairs p WHERE p.run_date = rows_.run_date) AS late_pairs,
       max(loaded_at) AS last_loaded_at
FROM rows_ GROUP BY run_date
