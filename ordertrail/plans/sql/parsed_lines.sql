-- Every exported line, with its document if it is good.
SELECT line_id, collection_name, doc, doc ->> '/_id/$oid' AS doc_id,
       try_cast(doc ->> '/updated_at/$date' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at
FROM (
    SELECT *, if(json_type(parsed, '/_id/$oid') = 'VARCHAR', parsed, NULL) AS doc
    FROM (SELECT *, try_cast(doc_json AS JSON) AS parsed FROM landing_documents)
)
