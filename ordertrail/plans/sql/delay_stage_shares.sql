-- uses: wide_orders
WITH totals AS (
    SELECT unnest(['approval', 'seller_handling', 'transit']) AS stage,
           unnest([sum(round(approval_delay_days * 24)),
                   sum(round(seller_handling_days * 24)),
                   sum(round(transit_days * 24))]) AS hours
    FROM wide_orders
    WHERE late
)
SELECT stage, hours / 24 AS total_days,
       if(count(hours) OVER () = 3, hours / nullif(sum(hours) OVER (), 0), NULL) AS pct_of_delay
FROM totals
