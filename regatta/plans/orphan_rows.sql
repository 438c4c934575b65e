-- State-table rows whose repository is not listed.
WITH listed AS (SELECT DISTINCT repo_id FROM repositories),
rows AS (
  SELECT 'source_files' AS table_name, repo_id FROM source_files
  UNION ALL SELECT 'file_snapshots', repo_id FROM file_snapshots
  UNION ALL SELECT 'branch_refs', repo_id FROM branch_refs
  UNION ALL SELECT 'ref_commits', repo_id FROM ref_commits
  UNION ALL SELECT 'pull_requests', repo_id FROM pull_requests
  UNION ALL SELECT 'stage_log', repo_id FROM stage_log
)
SELECT table_name, repo_id, count(*) AS n_rows FROM rows
WHERE repo_id NOT IN (SELECT repo_id FROM listed) GROUP BY table_name, repo_id
