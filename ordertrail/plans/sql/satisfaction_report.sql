-- uses: satisfaction_by_delivery, status_labels
SELECT (row_number() OVER (ORDER BY place))::INT AS row_rank, delivery_outcome, order_count,
       round_even(avg_review_score * 100, 0) / 100 AS avg_review_score,
       round_even(avg_delivery_days * 10, 0) / 10 AS avg_delivery_days
FROM satisfaction_by_delivery JOIN status_labels USING (delivery_status)
