-- Per due date: on-time and late rows and distinct on-time pairs.
WITH f AS (
  SELECT *, coalesce(loaded_at < timezone('America/Sao_Paulo', CAST(due_date - 9 AS TIMESTAMP)), false) AS ontime
  FROM installment_audience WHERE due_date IS NOT NULL
)
SELECT due_date, count_if(ontime) AS ontime_rows, count_if(NOT ontime) AS late_rows,
       (SELECT count(*) FROM (SELECT DISTINCT account_id, campaign_id_raw FROM f g WHERE g.ontime AND g.due_date = f.due_date)) AS ontime_pairs
FROM f GROUP BY due_date
