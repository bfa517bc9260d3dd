-- Attempts reported more than once and whether the reports disagree.
WITH n AS (SELECT run_id, campaign_id, attempt, upper(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS s, log FROM job_results)
SELECT run_id, campaign_id, attempt, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT s) FILTER (WHERE s IS NOT NULL)), []) AS statuses,
       count(DISTINCT struct_pack(s := s, log := log)) > 1 AS conflicting
FROM n GROUP BY run_id, campaign_id, attempt HAVING count(*) >= 2
