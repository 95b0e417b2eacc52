-- uses: fact_orders
SELECT metric, row_count,
       round_even(row_count / nullif(orders, 0) * 100 * 10, 0) / 10 AS pct_of_total
FROM (
    SELECT count(*) AS orders, count(*) AS total_rows,
           count(*) - count(COLUMNS('^(?:order_)?(.*_at|avg_review_score|delivery_status)$'))
               AS "null_\1"
    FROM fact_orders
) UNPIVOT (row_count FOR metric IN (COLUMNS(* EXCLUDE (orders))))
