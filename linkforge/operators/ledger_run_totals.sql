-- Per run id: dates, rows, distinct rows, accounts, campaigns and status counts.
WITH l AS (SELECT *, upper(regexp_replace(job_status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS s FROM ledger_history),
d AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT run_date, due_date, campaign_id, account_id, collected_at, job_status, run_id, job_name FROM ledger_history) GROUP BY run_id)
SELECT l.run_id, min(run_date) AS run_date, min(due_date) AS due_date, count(*) AS rows, any_value(d.n) AS distinct_rows,
       count(DISTINCT account_id) AS accounts, count(DISTINCT campaign_id) AS campaigns,
       count_if(s = 'SUCCEEDED') AS succeeded_rows, count_if(s = 'UNKNOWN') AS unknown_rows,
       count_if(s IS NULL) AS null_rows, count_if(s NOT IN ('SUCCEEDED', 'UNKNOWN')) AS other_rows
FROM l JOIN d ON d.run_id = l.run_id GROUP BY l.run_id
