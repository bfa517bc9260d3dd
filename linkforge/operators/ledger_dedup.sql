-- Distinct ledger rows with their number of copies.
SELECT run_date, due_date, campaign_id, account_id, collected_at, job_status, run_id, job_name, count(*) AS copies FROM ledger_history GROUP BY ALL
