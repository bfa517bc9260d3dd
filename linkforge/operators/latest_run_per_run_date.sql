-- Per run date: the effective run and the rows it supersedes.
WITH per_run AS (
  SELECT run_date, run_id, max(collected_at) AS last_at, count(*) AS n FROM ledger_history GROUP BY run_date, run_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY last_at DESC, run_id DESC) AS k,
         count(*) OVER (PARTITION BY run_date) AS runs, sum(n) OVER (PARTITION BY run_date) AS total
  FROM per_run
)
SELECT run_date, runs, run_id AS latest_run_id, last_at AS latest_collected_at, n AS latest_rows,
       CAST(total - n AS BIGINT) AS superseded_rows
FROM ranked WHERE k = 1
