-- Kinds of log line of failed attempts, numbers as #, with the attempts of each outcome that have them.
WITH attempts AS (
  SELECT run_id, campaign_id, attempt, any_value(log) AS log,
         coalesce(any_value(upper(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))) = 'SUCCEEDED', false) AS ok
  FROM job_results GROUP BY run_id, campaign_id, attempt
  HAVING count(DISTINCT struct_pack(l := log, s := upper(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')))) = 1
), lines AS (
  SELECT DISTINCT run_id, campaign_id, attempt, ok,
         regexp_replace(regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]+', '#', 'g') AS pattern
  FROM (SELECT *, unnest(string_split(log, chr(10))) AS line FROM attempts)
)
SELECT pattern, count(*) FILTER (NOT ok) AS failed, count(*) FILTER (ok) AS succeeded, count(DISTINCT run_id) FILTER (NOT ok) AS runs,
       count(DISTINCT campaign_id) FILTER (NOT ok) AS campaigns, count(*) FILTER (NOT ok) / count(*) AS failed_share
FROM lines WHERE pattern <> '' GROUP BY pattern HAVING count(*) FILTER (NOT ok) > 0
