"""Spark-native ingest, history and summary jobs for economic time series.

The library turns the landed logs of a time-series service (fetch requests,
upstream metadata and observation responses, summarize calls and model
replies) into clean tables: a series catalog, a merged observation history,
per-series documents, prompts, summaries and operational reports.  Every
operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
