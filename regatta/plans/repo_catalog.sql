-- Normalised repositories with report key and acceptance.
WITH base AS (
  SELECT repo_id, config_id, name, source, domain, owner, base_url, project, provider AS raw_provider,
         lower(regexp_replace(kind, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS kind,
         replace(lower(regexp_replace(provider, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ' ', '') AS provider,
         regexp_replace(owner, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS owner_trim
  FROM repositories
), keyed AS (
  SELECT *,
         CASE WHEN kind = 'remote' THEN name
              WHEN kind = 'local' THEN regexp_extract(regexp_replace(source, '/+$', ''), '([^/]*)$', 1) END AS repo_key,
         CASE WHEN name IS NULL THEN 'missing_name'
              WHEN kind IS NULL OR kind NOT IN ('local', 'remote') THEN 'bad_kind'
              WHEN raw_provider IS NULL THEN 'missing_provider'
              WHEN provider = 'github' AND (domain IS NULL OR owner IS NULL) THEN 'missing_field'
              WHEN provider = 'azuredevops' AND (base_url IS NULL OR project IS NULL) THEN 'missing_field' END AS early
  FROM base
), counted AS (
  SELECT *, count(CASE WHEN early IS NULL THEN 1 END) OVER (PARTITION BY config_id, repo_key) AS competing FROM keyed
)
SELECT repo_id, config_id, repo_key, kind, provider, owner_trim AS owner,
       coalesce(early, CASE WHEN competing > 1 THEN 'duplicate_key' END) IS NULL AS accepted,
       coalesce(early, CASE WHEN competing > 1 THEN 'duplicate_key' END) AS reject_reason
FROM counted
