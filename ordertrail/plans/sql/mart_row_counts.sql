-- uses: monthly_sales, delivery_kpis, satisfaction_by_delivery, seller_performance
-- uses: seller_item_outcomes, product_delivery, top_state_outcomes, revenue_sunburst
SELECT 'mart_monthly_sales' AS model_name, count(*) AS row_count FROM monthly_sales
UNION ALL SELECT 'mart_delivery_kpis', count(*) FROM delivery_kpis
UNION ALL SELECT 'mart_satisfaction_by_delivery', count(*) FROM satisfaction_by_delivery
UNION ALL SELECT 'mart_seller_performance', count(*) FROM seller_performance
UNION ALL SELECT 'mart_seller_perf', count(*) FROM seller_item_outcomes
UNION ALL SELECT 'mart_pdt_delivery', count(*) FROM product_delivery
UNION ALL SELECT 'mart_delivery_delay_stages', 3
UNION ALL SELECT 'mart_delivery_revenue_risk', count(*) FROM top_state_outcomes
UNION ALL SELECT 'mart_delivery_sunburst', count(*) FROM revenue_sunburst
