"""Data quality checks for the staging and warehouse layers."""
