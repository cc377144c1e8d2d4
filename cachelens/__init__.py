"""Cache access-pattern analytics on Spark.

The library turns command-level captures of memcached traffic into one typed
access-log DataFrame and answers questions about it with Spark's own
expressions, aggregates, joins and window functions: hit rates and failure
counts, length and expiry histograms, update-to-get sequence analytics,
repeated-write analytics, results over time, per-key profiles, ad-hoc SQL,
keyed export, incremental and streaming ingestion.
"""

__all__ = ["schema"]
