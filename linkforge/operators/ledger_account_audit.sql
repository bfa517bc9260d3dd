-- Ledger trail of the accounts the latest run linked to its largest campaign.
WITH x AS (SELECT max(run_id) AS run_id FROM ledger_history), top AS (
  SELECT campaign_id FROM ledger_history WHERE run_id = (SELECT run_id FROM x)
  GROUP BY campaign_id ORDER BY count(*) DESC, campaign_id LIMIT 1
), req AS (
  SELECT DISTINCT account_id AS requested_id FROM ledger_history
  WHERE run_id = (SELECT run_id FROM x) AND campaign_id = (SELECT campaign_id FROM top)
)
SELECT q.requested_id, l.run_date, l.due_date, l.campaign_id, l.account_id, l.collected_at, l.job_status, l.run_id, l.job_name
FROM ledger_history l JOIN req q ON CASE WHEN regexp_matches(regexp_replace(l.account_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[0-9]+$') THEN (CASE WHEN ltrim(regexp_replace(l.account_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '0') = '' THEN '0' ELSE ltrim(regexp_replace(l.account_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '0') END) ELSE l.account_id END = CASE WHEN regexp_matches(regexp_replace(q.requested_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[0-9]+$') THEN (CASE WHEN ltrim(regexp_replace(q.requested_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '0') = '' THEN '0' ELSE ltrim(regexp_replace(q.requested_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '0') END) ELSE q.requested_id END
