"""Point-in-time customer analytics on Spark.

Turns raw account snapshots, transactions, segment history and product openings
into household and product features, look-alike prospect lists, propensity
models and their evaluation, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
