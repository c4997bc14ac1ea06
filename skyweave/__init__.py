"""skyweave: flight and weather analytics on Spark.

Aircraft position snapshots and weather observations are flattened, placed on
an equal-area hexagonal grid, and joined by cell and time. Every operator is a
DataFrame -> DataFrame function, so Catalyst plans the whole flow and Spark
distributes it; I/O lives only in ``sources`` and ``sinks``.
"""

__version__ = "0.1.0"
