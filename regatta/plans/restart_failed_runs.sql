-- Per repository: the latest attempt and the stage a restart begins from.
WITH stages AS (SELECT DISTINCT ON (run_id, stage_ord) * FROM stage_log),
attempts AS (SELECT repo_id, run_id, min(logged_at) AS started_at FROM stages GROUP BY repo_id, run_id),
latest AS (
  SELECT repo_id, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY started_at DESC, run_id DESC) AS rn FROM attempts
  ) WHERE rn = 1
),
failed AS (
  SELECT s.repo_id, s.run_id, s.stage, s.stage_ord, s.message,
         row_number() OVER (PARTITION BY s.repo_id, s.run_id ORDER BY s.stage_ord) AS rn
  FROM stages s JOIN latest l ON l.repo_id = s.repo_id AND l.run_id = s.run_id WHERE NOT s.ok
)
SELECT l.repo_id, l.run_id, f.stage AS failed_stage, f.stage_ord AS failed_ord, f.message,
       f.stage IS NOT NULL AND f.stage <> 'commit' AS needs_restart
FROM latest l LEFT JOIN failed f ON f.repo_id = l.repo_id AND f.run_id = l.run_id AND f.rn = 1
