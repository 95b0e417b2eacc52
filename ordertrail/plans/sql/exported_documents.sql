-- uses: exported_lines AS landing_documents, parsed_lines
-- The good lines of all exports.
SELECT p.*, delivery FROM parsed_lines p JOIN landing_documents USING (line_id)
WHERE doc_id IS NOT NULL
