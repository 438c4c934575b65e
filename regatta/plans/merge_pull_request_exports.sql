-- Current state of every pull request from its exports.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pr_id ORDER BY exported_at DESC) AS rn,
         count(DISTINCT exported_at) OVER (PARTITION BY pr_id) AS n_exports,
         min(created_at) OVER (PARTITION BY pr_id) AS first_seen
  FROM pull_requests
)
SELECT pr_id, repo_id, provider, head_ref, base_ref, state, title, exported_at, n_exports,
       (provider = 'github' AND state = 'open') OR (provider = 'azuredevops' AND state = 'active') AS is_open, first_seen
FROM ranked WHERE rn = 1
