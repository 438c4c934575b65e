-- Late stage rows and the worst delay per UTC day.
WITH stages AS (SELECT DISTINCT ON (run_id, stage_ord) * FROM stage_log)
SELECT CAST(logged_at AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(logged_at)) / 1e6 > 3600) AS n_late,
       max((epoch_us(received_at) - epoch_us(logged_at)) / 1e6) AS max_delay_seconds
FROM stages GROUP BY CAST(logged_at AS DATE)
