-- uses: load_merge AS shop_orders, fact_orders
SELECT * FROM fact_orders
