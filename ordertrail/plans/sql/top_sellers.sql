-- uses: seller_leaderboard
SELECT *, 'Seller ' || left(seller_id, 8) AS seller_label
FROM seller_leaderboard
WHERE row_rank <= 10
