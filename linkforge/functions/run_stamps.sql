-- Local date, time and run-id stamp, and whole-second instant of each attempt.
SELECT run_id, campaign_id, attempt,
       CAST(timezone('America/Sao_Paulo', finished_at) AS DATE) AS exec_date,
       strftime(timezone('America/Sao_Paulo', finished_at), '%H:%M:%S') AS exec_time,
       strftime(timezone('America/Sao_Paulo', finished_at), '%Y%m%d_%H%M%S') AS stamp_id,
       date_trunc('second', finished_at) AS collected_at
FROM job_results
