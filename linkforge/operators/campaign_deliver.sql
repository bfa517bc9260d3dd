-- One delivery result per campaign of the run, replaying recorded answers.
WITH cal_t AS (
  SELECT run_date, due_date_raw, regexp_replace(due_date_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM due_calendar
), pick AS (
  SELECT run_date, min(CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(t, '-', 1), TRY_CAST(split_part(t, '-', 2) AS INTEGER), TRY_CAST(split_part(t, '-', 3) AS INTEGER)) AS DATE) END) AS due_date, count(*) AS candidates FROM cal_t GROUP BY run_date
), x AS (
  SELECT max(run_id) AS run_id,
         CAST(strptime(left(max(run_id), 8), '%Y%m%d') AS DATE) AS run_date,
         timezone('America/Sao_Paulo', strptime(max(run_id), '%Y%m%d_%H%M%S')) AS instant
  FROM job_results
), r AS (
  SELECT x.run_date, p.due_date FROM x JOIN pick p ON p.run_date = x.run_date WHERE p.due_date IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.account_id, a.campaign_id_raw FROM installment_audience a JOIN r ON a.due_date = r.due_date
), snap AS (
  SELECT r.run_date, r.due_date, p.account_id, CASE WHEN regexp_matches(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END AS campaign_id
  FROM pairs p CROSS JOIN r
  WHERE CASE WHEN regexp_matches(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(p.campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END IS NOT NULL
), norm AS (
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
), delivered AS (
  SELECT c.campaign_id, coalesce(o.status, 'FAILED') AS status, coalesce(o.log, '') AS log
  FROM (SELECT DISTINCT campaign_id FROM snap) c
  LEFT JOIN outcomes o ON o.campaign_id = c.campaign_id AND o.run_id = (SELECT run_id FROM x)
)
SELECT campaign_id, status, log FROM delivered
