-- uses: warehouse_build
SELECT namespace_name AS dataset, model_name AS table_name, row_count
FROM warehouse_build
WHERE regexp_matches(model_name, 'order|customer|date|kpis|satisfaction|sales')
