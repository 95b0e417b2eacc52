-- uses: monthly_sales, delivery_kpis, seller_performance, seller_item_outcomes
-- uses: state_revenue_risk, top_state_outcomes, revenue_sunburst
WITH totals(mart_name, revenue) AS (
    SELECT 'monthly_sales', sum(total_revenue) FROM monthly_sales
    UNION ALL SELECT 'delivery_kpis', sum(total_revenue) FROM delivery_kpis
    UNION ALL SELECT 'seller_performance', sum(total_revenue) FROM seller_performance
    UNION ALL SELECT 'seller_item_outcomes', sum(seller_total_revenue) FROM seller_item_outcomes
    UNION ALL SELECT 'state_revenue_risk', sum(total_revenue) FROM state_revenue_risk
    UNION ALL SELECT 'top_state_outcomes', sum(revenue) FROM top_state_outcomes
    UNION ALL SELECT 'revenue_sunburst', sum(revenue) FROM revenue_sunburst
)
SELECT *, round(mart_revenue - source_revenue, 2) AS difference
FROM (
    SELECT mart_name, round(ifnull(revenue, 0), 2) AS mart_revenue,
           (SELECT ifnull(sum(price), 0)::DOUBLE FROM order_items) AS source_revenue
    FROM totals
)
