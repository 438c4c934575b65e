-- The next commit of each listed repository with its message.
WITH layers AS (
  SELECT repo_id, path, bool_or(layer = 'index') AS has_index, bool_or(layer = 'work') AS has_work,
         max(content_hash) FILTER (WHERE layer = 'work') AS work_hash
  FROM file_snapshots GROUP BY repo_id, path
), messages AS (
  SELECT r.repo_id,
         coalesce(c.commit_title, 'feat: code migration')
           || CASE WHEN c.commit_description IS NOT NULL AND len(c.commit_description) > 0
                   THEN chr(10) || array_to_string(c.commit_description, chr(10)) ELSE '' END AS commit_message
  FROM repositories r LEFT JOIN run_configs c ON c.config_id = r.config_id
)
SELECT l.repo_id, l.path, l.work_hash AS content_hash, m.commit_message
FROM layers l JOIN messages m ON m.repo_id = l.repo_id
WHERE l.has_index AND l.has_work
