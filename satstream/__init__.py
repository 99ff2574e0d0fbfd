"""Spark-native analytics for a feed of unconfirmed Bitcoin transactions.

Subpackages: ``functions`` (column helpers), ``operators`` (DataFrame
transforms), ``sources`` (topics and archive), ``streaming`` (streaming
jobs) and ``plans`` (batch report and named datasets).
"""

__version__ = "0.1.0"
