-- uses: delivery_stages
SELECT *
FROM delivery_stages o,
     LATERAL (SELECT count(*) AS item_count,
                     ifnull(sum(price), 0)::DOUBLE AS order_revenue,
                     ifnull(sum(freight_value), 0)::DOUBLE AS order_freight
              FROM order_items i WHERE i.order_id = o.order_id),
     LATERAL (SELECT mean(review_score) AS avg_review_score, nullif(count(*), 0) AS review_count
              FROM order_reviews r WHERE r.order_id = o.order_id)
