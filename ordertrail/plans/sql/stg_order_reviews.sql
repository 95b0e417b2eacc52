SELECT * EXCLUDE (review_comment_title, review_comment_message) FROM order_reviews
