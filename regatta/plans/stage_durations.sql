-- Time spent per stage between consecutive logged stages of an attempt.
WITH stages AS (SELECT DISTINCT ON (run_id, stage_ord) * FROM stage_log),
timed AS (
  SELECT stage, ok,
         (epoch_us(logged_at) - epoch_us(lag(logged_at) OVER (PARTITION BY run_id ORDER BY stage_ord))) / 1e6 AS seconds
  FROM stages
)
SELECT stage, count(*) AS n, avg(seconds) AS avg_seconds, max(seconds) AS max_seconds,
       avg(CASE WHEN ok THEN 0.0 ELSE 1.0 END) AS failed_share
FROM timed WHERE seconds IS NOT NULL GROUP BY stage
