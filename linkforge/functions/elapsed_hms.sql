-- Delivery span of each run in whole seconds and as HH:MM:SS.
WITH s AS (
  SELECT run_id, CAST(floor((epoch_us(max(finished_at)) - epoch_us(min(finished_at))) / 1000000) AS BIGINT) AS seconds
  FROM job_results GROUP BY run_id
)
SELECT run_id, seconds, printf('%02d:%02d:%02d', seconds // 3600, (seconds // 60) % 60, seconds % 60) AS elapsed FROM s
