WITH RECURSIVE ${foreign_keys},
${broken_rules},
findings (table_name, id, precedence) AS (
    (
        SELECT table_name, id, 1 FROM failed_checks
        UNION ALL SELECT table_name, id, 2 FROM bad_labels
        UNION ALL SELECT table_name, id, 3 FROM shared_keys WHERE id > first_id
        UNION ALL SELECT table_name, id, 4 FROM orphans
    )
    UNION
    SELECT links.table_name, links.id, 5
    FROM links JOIN findings ON findings.table_name = parent AND findings.id = parent_id
)
SELECT table_name, id,
       ['check', 'label', 'duplicate', 'orphan', 'parent'][min(precedence)] AS reason
FROM findings
GROUP BY table_name, id
