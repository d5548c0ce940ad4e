WITH ${foreign_keys}
SELECT * FROM orphans
