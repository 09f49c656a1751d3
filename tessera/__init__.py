"""tessera: batch and streaming data jobs on PySpark.

The package turns raw movie-rating files, wide cumulative time series and a
purchase log into typed tables and reports.  Every job is a plain function
that builds a Spark plan from DataFrame calls; I/O stays at the edges.

Subpackages:

* ``functions`` - column expressions (typed parsing, text folding).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning,
  reshaping, joins and aggregates, windows, sessions, sketches).
* ``sources``   - readers and writers (parquet tables, CSV, JDBC, URLs).
* ``plans``     - the jobs themselves, each ``(spark, folder) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
