"""Data quality checks for source feeds and the tables loaded from them."""
