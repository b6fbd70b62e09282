"""stratum: a retail sales warehouse and analytics library built on PySpark.

Every job is a function from DataFrames (or a folder of Parquet tables) to a
DataFrame, expressed with Spark's built-in DataFrame and SQL operators so that
Catalyst can push filters into the scans, prune columns and plan the shuffles.

Subpackages:

* ``sources``   - reading the raw tables, delimited text and JSON documents, and
  writing results back out.
* ``functions`` - column expressions shared by the jobs (rounding, dates, text).
* ``operators`` - reusable DataFrame operators: cleansing, surrogate keys,
  quality checks, sequences, hierarchies, cohorts, table changes.
* ``plans``     - the jobs themselves: the bronze/silver/gold warehouse, sales
  reports, retail time series, legislator cohorts and staff analyses.
* ``streaming`` - restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
