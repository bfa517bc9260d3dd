-- Longest and current streak of unsuccessful runs per job.
WITH parsed AS (
  SELECT job_name, status, log_path,
         CASE WHEN regexp_matches(exec_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
               AND regexp_matches(exec_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
               AND TRY_CAST(exec_date AS DATE) IS NOT NULL
              THEN timezone('America/Sao_Paulo', TRY_CAST(exec_date || ' ' || exec_time AS TIMESTAMP)) END AS started_at,
         CASE WHEN regexp_matches(elapsed, '^[0-9]+:[0-5][0-9]:[0-5][0-9]$')
              THEN TRY_CAST(split_part(elapsed, ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(elapsed, ':', 2) AS BIGINT) * 60 + CAST(split_part(elapsed, ':', 3) AS BIGINT) END AS elapsed_seconds,
         CAST(CASE upper(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) WHEN 'SUCCESS' THEN 0 WHEN 'FAILURE' THEN 1 WHEN 'NO_DATA' THEN 2 END AS INTEGER) AS code,
         list_filter(list_transform(string_split(tables, ','), lambda p: regexp_replace(p, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), lambda p: p <> '') AS tables,
         "user", mode
  FROM (SELECT DISTINCT * FROM run_log)
), ordered AS (
  SELECT job_name, started_at, upper(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) <> 'SUCCESS' AS fail,
         row_number() OVER (PARTITION BY job_name ORDER BY started_at, log_path) AS pos
  FROM parsed WHERE started_at IS NOT NULL
), isl AS (
  SELECT *, pos - row_number() OVER (PARTITION BY job_name, fail ORDER BY pos) AS grp FROM ordered
), streaks AS (
  SELECT job_name, grp, count(*) AS len, min(started_at) AS s, max(started_at) AS e, max(pos) AS last_pos
  FROM isl WHERE fail GROUP BY job_name, grp
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY len DESC, s) AS k FROM streaks) WHERE k = 1
), jobs AS (
  SELECT job_name, count(*) AS runs, max(pos) AS n FROM ordered GROUP BY job_name
)
SELECT j.job_name, j.runs, coalesce(b.len, 0) AS longest, b.s AS streak_start, b.e AS streak_end,
       coalesce((SELECT len FROM streaks st WHERE st.job_name = j.job_name AND st.last_pos = j.n), 0) AS current
FROM jobs j LEFT JOIN best b ON b.job_name = j.job_name
