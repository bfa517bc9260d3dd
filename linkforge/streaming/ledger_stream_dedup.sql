-- Distinct ledger rows.
SELECT DISTINCT run_date, due_date, campaign_id, account_id, collected_at, job_status, run_id, job_name FROM ledger_history
