-- Hidden directories that pruning skips, with the readable files and bytes below each.
WITH files AS (
  SELECT DISTINCT repo_id, path, coalesce(octet_length(content), 0) AS n_bytes
  FROM source_files
  WHERE read_error IS NULL AND repo_id IN (SELECT repo_id FROM repositories)
), hidden AS (
  SELECT repo_id, path, n_bytes, regexp_extract(path, '^((?:[^/]*/)*?\.[^/]*)/', 1) AS hidden_dir
  FROM files WHERE regexp_matches(path, '(^|/)\.[^/]*/')
)
SELECT repo_id, hidden_dir, count(*) AS n_files, sum(n_bytes) AS n_bytes FROM hidden GROUP BY repo_id, hidden_dir
