-- Local branches tracking a remote ref the export lacks.
SELECT DISTINCT l.repo_id, l.ref, l.upstream
FROM branch_refs l
WHERE NOT l.is_remote AND l.upstream IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM branch_refs r WHERE r.repo_id = l.repo_id AND r.ref = l.upstream AND r.is_remote)
