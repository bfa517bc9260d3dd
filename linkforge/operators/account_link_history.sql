-- Per exact account text: runs, campaigns, due dates and failed rows.
SELECT account_id, count(DISTINCT run_id) AS runs, count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT due_date) AS due_dates, min(due_date) AS first_due_date, max(due_date) AS last_due_date,
       count(*) AS rows,
       count_if(upper(regexp_replace(job_status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IS NOT NULL AND upper(regexp_replace(job_status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) <> 'SUCCEEDED') AS failed_rows
FROM ledger_history GROUP BY account_id
