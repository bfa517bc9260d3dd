-- Days of the calendar's span without a valid due date, and why.
WITH cal_t AS (
  SELECT run_date, due_date_raw, regexp_replace(due_date_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM due_calendar
), pick AS (
  SELECT run_date, min(CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(t, '-', 1), TRY_CAST(split_part(t, '-', 2) AS INTEGER), TRY_CAST(split_part(t, '-', 3) AS INTEGER)) AS DATE) END) AS due_date, count(*) AS candidates FROM cal_t GROUP BY run_date
), span AS (
  SELECT CAST(unnest(generate_series(CAST(min(run_date) AS TIMESTAMP), CAST(max(run_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS run_date
  FROM due_calendar
)
SELECT s.run_date, CASE WHEN p.run_date IS NULL THEN 'missing' ELSE 'no_valid' END AS reason
FROM span s LEFT JOIN pick p ON p.run_date = s.run_date
WHERE p.due_date IS NULL
