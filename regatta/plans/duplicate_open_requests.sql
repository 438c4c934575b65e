-- Head and base pairs with several pull requests open.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pr_id ORDER BY exported_at DESC) AS rn FROM pull_requests
), current AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND ((provider = 'github' AND state = 'open') OR (provider = 'azuredevops' AND state = 'active'))
)
SELECT repo_id, provider, head_ref, base_ref, count(*) AS n_open, list_sort(list(pr_id)) AS pr_ids
FROM current GROUP BY repo_id, provider, head_ref, base_ref HAVING count(*) >= 2
