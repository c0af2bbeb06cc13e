"""Batch jobs that combine sources, operators and storage into daily and historical pipelines."""
