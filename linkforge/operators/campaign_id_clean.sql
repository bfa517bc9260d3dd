-- Audience rows whose raw campaign is a valid 64-bit id, with the id.
SELECT account_id, campaign_id_raw, CASE WHEN regexp_matches(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END AS campaign_id, due_date, loaded_at
FROM installment_audience WHERE CASE WHEN regexp_matches(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(campaign_id_raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END IS NOT NULL
