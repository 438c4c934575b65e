-- Each manifest's rules in application order.
SELECT c.config_id,
       CAST(row_number() OVER (PARTITION BY c.config_id ORDER BY r.rule_ord, r.rule_id) - 1 AS INTEGER) AS step,
       r.rule_id, r.pattern, r.replacement
FROM run_configs c JOIN rewrite_rules r ON r.rule_set_id = c.rule_set_id
