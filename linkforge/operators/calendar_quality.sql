-- Per run date: null, padded, invalid, valid, distinct and repeated candidates.
WITH c AS (
  SELECT run_date, due_date_raw, regexp_replace(due_date_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM due_calendar
), v AS (
  SELECT run_date, due_date_raw, t, CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(t, '-', 1), TRY_CAST(split_part(t, '-', 2) AS INTEGER), TRY_CAST(split_part(t, '-', 3) AS INTEGER)) AS DATE) END AS d FROM c
)
SELECT run_date,
       count(*) AS candidates,
       count_if(due_date_raw IS NULL) AS nulls,
       count_if(due_date_raw IS NOT NULL AND t <> due_date_raw) AS padded,
       count_if(due_date_raw IS NOT NULL AND d IS NULL) AS invalid,
       count_if(d IS NOT NULL) AS valid,
       count(DISTINCT d) AS distinct_dates,
       count(*) - count(DISTINCT struct_pack(r := due_date_raw)) AS repeated
FROM v GROUP BY run_date
