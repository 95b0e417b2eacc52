-- uses: exported_lines AS landing_documents, document_fields
SELECT * FROM document_fields
