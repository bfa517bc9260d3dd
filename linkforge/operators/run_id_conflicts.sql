-- Run ids whose ledger rows mix dates, instants or job names.
WITH per_run AS (
  SELECT run_id, count(DISTINCT run_date) AS run_dates, count(DISTINCT due_date) AS due_dates,
         count(DISTINCT collected_at) AS collected, count(DISTINCT job_name) AS job_names,
         NOT coalesce(bool_or(run_date = TRY_CAST(strptime(left(run_id, 8), '%Y%m%d') AS DATE)), false) AS date_mismatch
  FROM ledger_history GROUP BY run_id
)
SELECT p.run_id, run_dates, due_dates, collected, job_names, date_mismatch,
       p.run_id IN (SELECT run_id FROM job_results) AS in_results
FROM per_run p WHERE run_dates > 1 OR due_dates > 1 OR collected > 1 OR job_names > 1 OR date_mismatch
