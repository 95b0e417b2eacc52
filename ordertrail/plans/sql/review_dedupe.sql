SELECT order_id, review_id, review_score, review_answer_timestamp,
       count(*) OVER answers AS answer_count,
       count(DISTINCT review_score) OVER answers > 1 AS score_changed
FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL)
WINDOW answers AS (PARTITION BY order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id, review_score
)
