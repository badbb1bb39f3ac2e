"""civicframe: composable PySpark operators and analyses for civic open data.

The package turns three public-data analyses (a street-tree census, a list of
fast-growing companies and monthly food-benefit counts per community district)
into Spark jobs built from small, reusable ``DataFrame -> DataFrame`` operators.

Layout:

* ``civicframe.functions``  column expressions (text, numbers, dates, lookups)
* ``civicframe.operators``  table operators (cleaning, aggregation, statistics,
  ranking, reshaping, profiling, search)
* ``civicframe.sources``    readers with declared schemas, ingest jobs with
  quarantine, and tables that grow load by load
* ``civicframe.plans``      the analyses themselves, each a function of
  DataFrames plus a ``*_job(spark, data_dir)`` entry point
* ``civicframe.streaming``  Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
