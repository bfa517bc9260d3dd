-- Normalized status, log with null as empty, and exact success test.
SELECT run_id, campaign_id, attempt, upper(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS status, coalesce(log, '') AS log,
       coalesce(upper(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'SUCCEEDED', false) AS ok
FROM job_results
