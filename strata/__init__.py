"""Layered customer-record pipelines on Apache Spark.

Raw records are ingested with audit columns (bronze), checked against named
quality rules, cleansed and deduplicated (silver), and turned into slowly
changing dimensions and summary tables (gold). Every step is a DataFrame
function, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
