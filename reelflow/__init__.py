"""reelflow: rental-business analytics and stock-feed ingestion on Apache Spark.

Everything is expressed with DataFrames, Spark SQL functions and Structured
Streaming so that the same code runs on a laptop and on a large cluster.
Modules:

* ``reelflow.tables``     declared schemas of the rental and feed tables, loaders
* ``reelflow.functions``  column expressions (ISO dates, feed JSON bodies, names)
* ``reelflow.operators``  reusable DataFrame building blocks (dedup, top-k, graph, ...)
* ``reelflow.plans``      the reports and jobs, each a function of DataFrames plus a
                          ``*_job(spark, root)`` wrapper that reads the tables under ``root``
* ``reelflow.sources``    landing, backup, snapshot and parallel-scan connectors
* ``reelflow.streaming``  incremental jobs built on Structured Streaming
"""

__version__ = "0.2.0"
