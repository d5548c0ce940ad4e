WITH ${broken_rules}
SELECT * FROM shared_keys
