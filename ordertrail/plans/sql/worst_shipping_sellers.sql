-- uses: seller_leaderboard
SELECT (row_number() OVER (ORDER BY late_shipping_pct DESC, seller_id NULLS FIRST))::INT
           AS row_rank,
       * EXCLUDE (row_rank),
       'Seller ' || left(seller_id, 8) AS seller_label,
       late_shipping_pct * 100 AS late_shipping_display
FROM seller_leaderboard
WHERE late_shipping_pct IS NOT NULL
ORDER BY 1
LIMIT 10
