-- Each repository's default branch name.
SELECT repo_id,
       coalesce(min(CASE WHEN is_remote AND coalesce(is_default, false)
                         THEN CASE WHEN starts_with(ref, 'origin/') THEN substr(ref, 8) ELSE ref END END),
                min(CASE WHEN NOT is_remote AND coalesce(is_default, false) THEN ref END)) AS default_branch
FROM branch_refs GROUP BY repo_id
