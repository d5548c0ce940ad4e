WITH ${documents}
SELECT collection,
       row_number() OVER (PARTITION BY collection ORDER BY strlen(document) DESC, id)::INT
           AS size_rank,
       id,
       strlen(document) AS size_bytes,
       sum(strlen(document)) OVER (PARTITION BY collection)::BIGINT AS collection_bytes
FROM all_documents
QUALIFY size_rank <= 20
