"""marquee: Spark jobs for loading, validating, querying, searching, profiling
and laying out a large film catalogue and the statement log of its database.

``marquee.plans`` holds the catalogue's jobs, each ``(spark, folder, ...) ->
DataFrame``; ``marquee.operators``, ``marquee.functions``, ``marquee.sources``
and ``marquee.streaming`` hold the reusable pieces they are built from.
"""

__version__ = "0.1.0"
