-- uses: exported_documents
-- The line that stands for each document after each of three runs along a cursor.
WITH ever_read AS (
    SELECT * FROM exported_documents
    QUALIFY (updated_at < max(updated_at) OVER (
        PARTITION BY collection_name ORDER BY delivery
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT DISTINCT ON (run, collection_name, doc_id) run, collection_name, doc_id, updated_at, line_id
FROM ever_read JOIN (VALUES (1), (2), (3)) runs(run) ON delivery <= run
ORDER BY updated_at DESC NULLS LAST, line_id DESC
