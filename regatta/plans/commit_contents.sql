-- Added, modified and deleted paths of each listed repository's next commit.
WITH layers AS (
  SELECT repo_id, path, bool_or(layer = 'head') AS has_head, max(content_hash) FILTER (WHERE layer = 'head') AS head_hash,
         bool_or(layer = 'index') AS has_index, bool_or(layer = 'work') AS has_work,
         max(content_hash) FILTER (WHERE layer = 'work') AS work_hash
  FROM file_snapshots WHERE repo_id IN (SELECT repo_id FROM repositories) GROUP BY repo_id, path
), judged AS (
  SELECT repo_id, path,
         CASE WHEN has_index AND has_work AND NOT has_head THEN 'added'
              WHEN has_head AND NOT (has_index AND has_work) THEN 'deleted'
              WHEN has_index AND has_work AND has_head AND work_hash IS DISTINCT FROM head_hash THEN 'modified' END AS change
  FROM layers
)
SELECT repo_id, path, change FROM judged WHERE change IS NOT NULL
