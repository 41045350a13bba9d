"""farebox: taxi and for-hire trip analytics on PySpark.

Loading jobs conform monthly trip files whose schemas drift, land them in a
lake partitioned by service and source month, and register them as tables.
Models stage, deduplicate and join the trips into facts and a monthly revenue
mart; data tests check the staged models; reports answer ad-hoc questions; and
streaming jobs publish and consume JSON trip messages.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming, so
Catalyst plans it and executors do the work.
"""

__version__ = "0.1.0"
