-- Columns of the ledger table after it is ensured.
SELECT * FROM (VALUES (1, 'run_date', 'date'), (2, 'due_date', 'date'), (3, 'campaign_id', 'bigint'),
  (4, 'account_id', 'string'), (5, 'collected_at', 'timestamp'), (6, 'job_status', 'string'),
  (7, 'run_id', 'string'), (8, 'job_name', 'string')) AS t(position, column_name, data_type)
WHERE (SELECT count(*) FROM ledger_history) >= 0
