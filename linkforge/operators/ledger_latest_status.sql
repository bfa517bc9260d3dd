-- Per linked key: the latest run's row and the number of runs that wrote it.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY due_date, campaign_id, account_id
                               ORDER BY collected_at DESC, run_id DESC, job_status DESC NULLS LAST) AS k,
         count(DISTINCT run_id) OVER (PARTITION BY due_date, campaign_id, account_id) AS runs
  FROM ledger_history
)
SELECT due_date, campaign_id, account_id, run_id, run_date, collected_at, job_status, runs FROM ranked WHERE k = 1
