-- The lines of all exports, each with the number of its delivery.
SELECT *, 1 AS delivery FROM landing_documents
UNION ALL
SELECT * EXCLUDE (exported_at), if(exported_at < '2019-01-16', 2, 3) FROM document_changes
