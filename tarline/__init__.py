"""Road-surface enrichment, publication and statistics on Apache Spark."""

__version__ = "0.1.0"
