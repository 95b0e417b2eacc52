-- uses: wide_orders
SELECT if(grouping(customer_state) = 1, 'all', 'state') AS level, customer_state,
       count(*) AS order_count,
       if(least(count(DISTINCT x), count(DISTINCT y)) > 1, corr(y, x), NULL) AS correlation,
       if(correlation IS NOT NULL, regr_slope(y, x), NULL) AS score_per_day
FROM (SELECT customer_state, delivery_delay_days AS x, avg_review_score AS y FROM wide_orders)
WHERE x + y IS NOT NULL
GROUP BY ROLLUP (customer_state)
