WITH ${broken_rules}
SELECT * FROM bad_labels
