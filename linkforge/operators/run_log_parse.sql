-- Typed fields of every run-metrics record.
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
  FROM run_log
)
SELECT job_name, started_at, elapsed_seconds, code, tables, "user", mode, log_path FROM parsed
