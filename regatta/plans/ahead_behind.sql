-- Commits ahead of and behind the upstream for every tracking branch.
WITH tracking AS (SELECT DISTINCT repo_id, ref, upstream FROM branch_refs WHERE NOT is_remote AND upstream IS NOT NULL),
counts AS (
  SELECT t.repo_id, t.ref, t.upstream,
         (SELECT count(DISTINCT c.sha) FROM ref_commits c WHERE c.repo_id = t.repo_id AND c.ref = t.ref
            AND c.sha NOT IN (SELECT u.sha FROM ref_commits u WHERE u.repo_id = t.repo_id AND u.ref = t.upstream)) AS ahead,
         (SELECT count(DISTINCT u.sha) FROM ref_commits u WHERE u.repo_id = t.repo_id AND u.ref = t.upstream
            AND u.sha NOT IN (SELECT c.sha FROM ref_commits c WHERE c.repo_id = t.repo_id AND c.ref = t.ref)) AS behind
  FROM tracking t
)
SELECT repo_id, ref, upstream, ahead, behind, ahead > 0 AND behind > 0 AS diverged FROM counts
