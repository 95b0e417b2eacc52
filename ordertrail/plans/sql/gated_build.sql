-- uses: warehouse_build, quality_suite
WITH failed AS (
    SELECT model_name, count(*) AS failed_tests FROM quality_suite WHERE NOT passed GROUP BY ALL
),
inputs(model_name, input) AS (
    SELECT model_name, 'fact_orders' FROM warehouse_build
    WHERE namespace_name = 'reporting' AND model_name <> 'mart_seller_performance'
    UNION ALL VALUES
        ('mart_delivery_kpis', 'dim_customer'), ('mart_delivery_revenue_risk', 'dim_customer'),
        ('mart_delivery_sunburst', 'dim_customer'), ('mart_seller_perf', 'dim_seller'),
        ('mart_pdt_delivery', 'dim_products')
),
skipped AS (SELECT DISTINCT model_name FROM inputs WHERE input IN (SELECT model_name FROM failed))
SELECT model_name, if(failed_tests > 0, 'failed', 'passed') AS build_status,
       ifnull(failed_tests, 0) AS failed_tests, row_count
FROM warehouse_build ANTI JOIN skipped USING (model_name) LEFT JOIN failed USING (model_name)
UNION ALL
SELECT model_name, 'skipped', NULL, NULL FROM skipped
