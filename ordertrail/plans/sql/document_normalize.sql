-- uses: parsed_lines
SELECT line_id, tier_index::INT AS tier_index, doc_id,
       if(json_type(doc, '/seller_id') = 'VARCHAR', doc ->> '/seller_id', NULL) AS seller_id,
       doc ->> '/zip_pattern/$regularExpression/pattern' AS zip_pattern,
       doc ->> '/fee_formula/$code' AS fee_formula,
       hex(try(from_base64(doc ->> '/label_logo/$binary/base64'))) AS label_logo_hex,
       make_timestamp(try_cast(doc ->> '/synced_at/$timestamp/t' AS BIGINT) * 1000000) AS synced_at,
       doc ->> '/carrier/ref/$oid' AS carrier_ref,
       try_cast(tier ->> '/max_weight_g' AS BIGINT) AS max_weight_g,
       tier ->> '/fee/$numberDecimal' AS fee,
       try_cast(tier ->> '/valid_from/$date' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS valid_from
FROM (
    SELECT *, json_extract(doc, '/tiers/' || tier_index) AS tier
    FROM (
        SELECT *, unnest(if(tiers > 0, range(tiers), [NULL])) AS tier_index
        FROM (SELECT *, json_array_length(doc, '/tiers')::BIGINT AS tiers FROM parsed_lines)
        WHERE collection_name = 'shipping_rules' AND doc_id IS NOT NULL
    )
)
