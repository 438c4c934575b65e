-- Per local branch: upstream and commits the upstream lacks.
WITH local AS (SELECT DISTINCT repo_id, ref, upstream FROM branch_refs WHERE NOT is_remote),
ahead AS (
  SELECT l.repo_id, l.ref, count(DISTINCT c.sha) AS ahead
  FROM local l JOIN ref_commits c ON c.repo_id = l.repo_id AND c.ref = l.ref
  WHERE l.upstream IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ref_commits u WHERE u.repo_id = l.repo_id AND u.ref = l.upstream AND u.sha = c.sha)
  GROUP BY l.repo_id, l.ref
)
SELECT l.repo_id, l.ref, l.upstream, l.upstream IS NOT NULL AS has_upstream,
       CASE WHEN l.upstream IS NULL THEN 0 ELSE coalesce(a.ahead, 0) END AS ahead,
       CASE WHEN l.upstream IS NULL THEN 0 ELSE coalesce(a.ahead, 0) END > 0 AS needs_push
FROM local l LEFT JOIN ahead a ON a.repo_id = l.repo_id AND a.ref = l.ref
