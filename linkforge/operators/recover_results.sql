-- Delivery results per run and campaign from the job runner's events: a success counts within 600 seconds of the upload.
WITH starts AS (
  SELECT run_id, campaign_id, upload_no, min(recorded_at) FILTER (event = 'UPLOAD') AS start FROM runner_transcript GROUP BY ALL
), successes AS (
  SELECT t.*, s.start, t.recorded_at BETWEEN s.start AND s.start + INTERVAL 600 SECOND AS in_time
  FROM runner_transcript t JOIN starts s USING (run_id, campaign_id, upload_no)
  WHERE event = 'STATUS' AND upper(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'SUCCEEDED'
), answers AS (
  SELECT run_id, campaign_id, coalesce(log, '') AS log FROM successes WHERE in_time
  QUALIFY row_number() OVER (PARTITION BY run_id, campaign_id ORDER BY upload_no, recorded_at, event_id) = 1
), linked AS (
  SELECT run_id, campaign_id, count(DISTINCT upload_no) AS times_linked FROM successes GROUP BY ALL
)
SELECT run_id, campaign_id, count(*) AS uploads, CASE WHEN any_value(a.log) IS NULL THEN 'FAILED' ELSE 'SUCCEEDED' END AS status,
       coalesce(any_value(a.log), '') AS log, coalesce(any_value(l.times_linked), 0) AS times_linked
FROM starts LEFT JOIN answers a USING (run_id, campaign_id) LEFT JOIN linked l USING (run_id, campaign_id)
GROUP BY run_id, campaign_id
