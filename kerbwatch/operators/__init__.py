"""Composable DataFrame transformations that are independent of storage paths.

Many accept ``by``: grouping columns, such as ``report_date``, whose groups are analysed separately.
This lets a single Spark job process any number of runs.
"""
