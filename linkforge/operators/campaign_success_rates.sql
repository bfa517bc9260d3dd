-- Per campaign: runs, successes, failures and rate of the retry outcomes.
WITH norm AS (
  SELECT run_id, campaign_id, attempt, upper(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS s, log FROM job_results
), att AS (
  SELECT run_id, campaign_id, attempt, count(DISTINCT struct_pack(s := s, log := log)) = 1 AS answered,
         coalesce(any_value(s) = 'SUCCEEDED', false) AS ok, coalesce(any_value(log), '') AS log
  FROM norm GROUP BY run_id, campaign_id, attempt
), keyed AS (
  SELECT k.run_id, k.campaign_id,
         bool_or(a.attempt = 1 AND a.answered) AS ans1, bool_or(a.attempt = 1 AND a.answered AND a.ok) AS ok1,
         max(CASE WHEN a.attempt = 1 THEN a.log END) AS log1,
         bool_or(a.attempt = 2 AND a.answered) AS ans2, bool_or(a.attempt = 2 AND a.answered AND a.ok) AS ok2,
         max(CASE WHEN a.attempt = 2 THEN a.log END) AS log2,
         bool_or(a.attempt = 3 AND a.answered) AS ans3, bool_or(a.attempt = 3 AND a.answered AND a.ok) AS ok3,
         max(CASE WHEN a.attempt = 3 THEN a.log END) AS log3
  FROM (SELECT DISTINCT run_id, campaign_id FROM job_results) k
  LEFT JOIN att a ON a.run_id = k.run_id AND a.campaign_id = k.campaign_id
  GROUP BY k.run_id, k.campaign_id
), outcomes AS (
  SELECT run_id, campaign_id,
         CASE WHEN NOT coalesce(ans1, false) THEN 'FAILED' WHEN ok1 THEN 'SUCCEEDED'
              WHEN NOT coalesce(ans2, false) THEN 'FAILED' WHEN ok2 THEN 'SUCCEEDED'
              WHEN NOT coalesce(ans3, false) THEN 'FAILED' WHEN ok3 THEN 'SUCCEEDED'
              ELSE 'FAILED' END AS status,
         CASE WHEN NOT coalesce(ans1, false) THEN '' WHEN ok1 THEN log1
              WHEN NOT coalesce(ans2, false) THEN '' WHEN ok2 THEN log2
              WHEN NOT coalesce(ans3, false) THEN '' ELSE log3 END AS log,
         CAST(CASE WHEN NOT coalesce(ans1, false) OR ok1 THEN 1
                   WHEN NOT coalesce(ans2, false) OR ok2 THEN 2 ELSE 3 END AS INTEGER) AS attempts_used
  FROM keyed
)
SELECT campaign_id, count(DISTINCT run_id) AS runs, count_if(status = 'SUCCEEDED') AS succeeded,
       count(DISTINCT run_id) - count_if(status = 'SUCCEEDED') AS failed,
       CAST(count_if(status = 'SUCCEEDED') AS DOUBLE) / count(DISTINCT run_id) AS success_rate,
       min(run_id) AS first_run, max(run_id) AS last_run
FROM outcomes GROUP BY campaign_id
