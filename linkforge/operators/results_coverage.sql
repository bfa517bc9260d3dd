-- Campaigns of the run's audience against campaigns the runner reported.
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
), a AS (SELECT campaign_id, count(*) AS n FROM snap GROUP BY campaign_id),
rep AS (SELECT DISTINCT campaign_id FROM job_results WHERE run_id = (SELECT run_id FROM x))
SELECT coalesce(a.campaign_id, rep.campaign_id) AS campaign_id, a.campaign_id IS NOT NULL AS in_audience,
       rep.campaign_id IS NOT NULL AS in_results, coalesce(a.n, 0) AS n_rows
FROM a FULL OUTER JOIN rep ON a.campaign_id = rep.campaign_id
