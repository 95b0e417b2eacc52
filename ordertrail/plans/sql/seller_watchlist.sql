-- uses: seller_item_outcomes
SELECT seller_id, seller_state, seller_item_count, late_item_count, late_item_pct,
       seller_item_count * (all_late / all_lines) AS expected_late_items,
       late_item_count / all_late AS share_of_late_items
FROM (
    SELECT *, sum(late_item_count) OVER () AS all_late, sum(seller_item_count) OVER () AS all_lines,
           10 * count(*) OVER (ORDER BY seller_item_count) >= 9 * count(*) OVER () AS large
    FROM seller_item_outcomes
)
WHERE large AND late_item_count * all_lines > all_late * seller_item_count
