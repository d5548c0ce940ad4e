-- Covers tables whose ids, lengths and required columns hold, as any copied from the database do.
WITH ${foreign_keys},
${broken_rules}
SELECT table_name, 'check' AS rule, id, column_name FROM failed_checks
UNION ALL SELECT table_name, 'label', id, column_name FROM bad_labels
UNION ALL SELECT table_name, 'unique_key', id, NULL FROM shared_keys
UNION ALL SELECT table_name, 'foreign_key', id, column_name FROM orphans
