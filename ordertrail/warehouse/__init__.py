"""The staging views, star schema and reporting marts, and the job that builds them."""
