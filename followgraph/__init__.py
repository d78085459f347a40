"""Follower-graph analytics on Apache Spark.

The package answers two questions about a directed "who follows whom" graph:
how popularity is distributed (follower counts, their histogram and integer
k-means over them) and how far apart accounts are (hop distances from one or
many sources, eccentricities and diameter estimates).

Layout:

* ``functions``  -- Column expressions: strict integer parsing, nearest centroid.
* ``sources``    -- readers and writers for tables and headerless text lines.
* ``operators``  -- DataFrame-in, DataFrame-out building blocks.
* ``plans``      -- complete jobs over a folder of tables, one per report.
* ``streaming``  -- Structured Streaming jobs that keep results current.
"""

__version__ = "0.1.0"
