"""Statistical models for ticket volume, payment propensity and anomaly detection.

Spark first aggregates tickets into daily time series or weighted training examples. Each series has
at most one entry per calendar day, and series are fitted in parallel.
"""
