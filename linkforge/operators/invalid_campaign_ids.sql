-- Raw campaign values that are not valid ids, with rows, accounts and due dates.
SELECT campaign_id_raw, count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts,
       min(due_date) AS first_due_date, max(due_date) AS last_due_date
FROM installment_audience WHERE CASE WHEN regexp_matches(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END IS NULL
GROUP BY campaign_id_raw
