-- Numeric accounts stored under several raw texts.
WITH d AS (
  SELECT account_id, regexp_replace(account_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM installment_audience WHERE account_id IS NOT NULL
), k AS (
  SELECT account_id, CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END AS account_key
  FROM d WHERE regexp_matches(t, '^[0-9]+$')
)
SELECT account_key, count(DISTINCT account_id) AS n_spellings, list_sort(list(DISTINCT account_id)) AS spellings,
       count(*) AS n_rows
FROM k GROUP BY account_key HAVING count(DISTINCT account_id) >= 2
