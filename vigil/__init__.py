"""vigil: data-quality checks, reconciliation and freshness monitoring on Spark.

The library is a set of functions that take and return Spark DataFrames:

* ``vigil.functions``  column expressions (missing values, formats, distances, JSON typing)
* ``vigil.operators``  checks, suites, comparisons, timeliness, lineage and reports
* ``vigil.sources``    reading and writing tables: CSV landing, gated publish, archives
* ``vigil.streaming``  Structured Streaming jobs for feeds that arrive continuously
* ``vigil.plans``      ready-made jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
