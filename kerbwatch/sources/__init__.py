"""Readers for JSON files, the paginated API, and CSV files written by previous runs."""
