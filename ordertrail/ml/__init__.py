"""Statistical models of delivery time, lateness, reviews, sellers and demand."""
