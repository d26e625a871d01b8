"""eventlake: keyed event analytics as composable Spark DataFrame functions.

Operators take and return DataFrames; order-sensitive operators take the
ordering columns explicitly, so the same code runs on any cluster size.
"""

__version__ = "0.1.0"
