"""Data quality checks for the landed pages and the stored tables."""
