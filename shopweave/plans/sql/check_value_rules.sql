WITH ${broken_rules}
SELECT * FROM failed_checks
