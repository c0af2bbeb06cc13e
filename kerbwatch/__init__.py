"""Daily reporting on parking and camera tickets, built on PySpark.

A *pull* is the raw records extracted from the source on one report date. Cleaning turns it into a
*snapshot* with one row per summons. A *run* stores that snapshot, compares it with the previous run
and publishes totals, trends, anomalies and alerts.
"""

from kerbwatch.settings import AlertThresholds, AnomalyRule, PullFilter, RunSettings

__all__ = ["AlertThresholds", "AnomalyRule", "PullFilter", "RunSettings"]
