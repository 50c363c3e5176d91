"""Starmart: a brokerage data warehouse on Spark.

Transforms raw customer, account and transaction documents into a validated star schema, reports, data-quality
findings, models and streaming tables. Every package has a ``jobs`` module whose functions take
``(spark, data_dir)``; its sibling modules implement the underlying DataFrame transformations.
"""

__version__ = "0.1.0"
