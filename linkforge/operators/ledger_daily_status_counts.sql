-- Ledger rows per run date and normalized status.
WITH l AS (SELECT *, upper(regexp_replace(job_status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS status FROM ledger_history),
d AS (SELECT run_date, status, count(*) AS n FROM (SELECT DISTINCT run_date, due_date, campaign_id, account_id, collected_at, job_status, run_id, job_name, status FROM l) GROUP BY ALL)
SELECT l.run_date, l.status, count(*) AS rows, any_value(d.n) AS distinct_rows,
       count(DISTINCT run_id) AS runs, count(DISTINCT campaign_id) AS campaigns
FROM l LEFT JOIN d ON d.run_date = l.run_date AND d.status IS NOT DISTINCT FROM l.status
GROUP BY l.run_date, l.status
