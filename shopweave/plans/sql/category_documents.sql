WITH ${documents}
SELECT id, document FROM all_documents WHERE collection = 'categories'
