-- uses: load_merge AS shop_orders, delivery_kpis
SELECT * FROM delivery_kpis
