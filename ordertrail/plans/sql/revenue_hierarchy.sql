-- uses: revenue_sunburst, status_labels
WITH slices AS (
    SELECT *, round(revenue * 100) AS cents
    FROM revenue_sunburst JOIN status_labels USING (delivery_status)
)
SELECT customer_state, delivery_outcome, revenue, 'outcome' AS level,
       cents / nullif(sum(cents) OVER (PARTITION BY customer_state), 0) AS share_of_parent
FROM slices
UNION ALL
SELECT customer_state, NULL, sum(cents) / 100, 'state',
       sum(cents) / nullif(sum(sum(cents)) OVER (), 0)
FROM slices
GROUP BY customer_state
