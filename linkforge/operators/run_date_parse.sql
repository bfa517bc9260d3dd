-- Strict Y-M-D reading of each due-date text; missing text gives the calendar's last run date.
WITH p AS (SELECT max(run_date) AS today FROM due_calendar)
SELECT run_date, due_date_raw,
       CASE WHEN due_date_raw IS NULL OR due_date_raw = '' THEN (SELECT today FROM p)
            ELSE CASE WHEN regexp_matches(due_date_raw, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(due_date_raw, '-', 1), TRY_CAST(split_part(due_date_raw, '-', 2) AS INTEGER), TRY_CAST(split_part(due_date_raw, '-', 3) AS INTEGER)) AS DATE) END END AS parsed
FROM due_calendar
