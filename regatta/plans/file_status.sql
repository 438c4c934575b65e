-- Staged, modified and untracked flags of every path.
WITH layers AS (
  SELECT repo_id, path,
         bool_or(layer = 'head') AS has_head, max(content_hash) FILTER (WHERE layer = 'head') AS head_hash,
         bool_or(layer = 'index') AS has_index, max(content_hash) FILTER (WHERE layer = 'index') AS index_hash,
         bool_or(layer = 'work') AS has_work, max(content_hash) FILTER (WHERE layer = 'work') AS work_hash
  FROM file_snapshots GROUP BY repo_id, path
)
SELECT repo_id, path,
       NOT ((has_index AND has_head AND index_hash IS NOT DISTINCT FROM head_hash) OR (NOT has_index AND NOT has_head)) AS staged,
       has_index AND NOT ((has_work AND work_hash IS NOT DISTINCT FROM index_hash)) AS modified,
       has_work AND NOT has_index AS untracked
FROM layers
