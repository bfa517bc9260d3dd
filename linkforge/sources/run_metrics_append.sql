-- The run log after appending one record for the latest job-runner run.
WITH x AS (
  SELECT max(run_id) AS run_id, timezone('America/Sao_Paulo', strptime(max(run_id), '%Y%m%d_%H%M%S')) AS t FROM job_results
), e AS (
  SELECT max(finished_at) AS e FROM job_results WHERE run_id = (SELECT run_id FROM x)
), s AS (
  SELECT greatest(CAST(floor((epoch_us((SELECT e FROM e)) - epoch_us(t)) / 1000000) AS BIGINT), 0) AS sec, t, run_id FROM x
)
SELECT * FROM run_log
UNION ALL
SELECT 'linkforge', 'AUDIENCE', 'SUCCESS', printf('%02d:%02d:%02d', sec // 3600, (sec // 60) % 60, sec % 60),
       strftime(timezone('America/Sao_Paulo', t), '%Y-%m-%d'), strftime(timezone('America/Sao_Paulo', t), '%H:%M:%S'), 'linkforge',
       'logs/AUDIENCE/' || run_id || '.log', 'due_calendar,installment_audience,link_ledger', 'AUTO', 'AUTO'
FROM s
