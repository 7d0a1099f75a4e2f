"""marketflow: Spark-native market time-series analytics.

Every operator is a ``DataFrame -> DataFrame`` function keyed by ``symbol`` so
that one plan serves thousands of series, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
