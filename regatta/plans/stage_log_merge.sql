-- The compacted stage log, one row per attempt and stage.
SELECT DISTINCT ON (run_id, stage_ord) run_id, stage_ord, repo_id, stage, ok, message, logged_at, received_at,
       (epoch_us(received_at) - epoch_us(logged_at)) / 1e6 > 3600 AS late
FROM stage_log
