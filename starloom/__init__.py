"""starloom: a Spark-native sales warehouse.

Turns multi-region sales feeds (CSV, Parquet, JSON) and daily exchange-rate
quotes into an analytics-ready star schema: raw tables with file lineage,
gap-filled daily rates, curated euro-denominated sales, six dimensions with
stable surrogate keys, a sales fact, key checks and a CSV export.

Every step is a DataFrame -> DataFrame transform built from Spark's own
operators, so Catalyst and AQE choose the physical plan.
"""

__version__ = "0.1.0"
