-- Per attempt: stages logged, success, first failure and whether the repository loaded.
WITH stages AS (SELECT DISTINCT ON (run_id, stage_ord) * FROM stage_log)
SELECT repo_id, run_id, count(DISTINCT stage_ord) AS stages, bool_and(ok) AS all_ok,
       arg_min(stage, stage_ord) FILTER (WHERE NOT ok) AS first_failed,
       coalesce(bool_or(stage = 'load' AND ok), false) AS loaded,
       min(logged_at) AS started_at, max(logged_at) AS ended_at
FROM stages GROUP BY repo_id, run_id
