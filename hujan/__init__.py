"""hujan: daily station weather observations on Spark.

The library turns archive API responses and landed reading batches into a
month-partitioned ``readings`` table and computes the station analyses
(moving averages, day-over-day changes, rainfall rankings, extremes, chart
datasets) with DataFrames and Spark SQL.

Subpackages:

* ``functions``  - column expressions shared by every job (number text,
  half-up rounding, strict dates, validation rules).
* ``sources``    - table readers with declared schemas, the archive payload
  parser, the parallel archive fetcher and JDBC transfer.
* ``operators``  - DataFrame -> DataFrame jobs: quality checks, station
  lookups, analyses, report data, audit reduction.
* ``plans``      - jobs with side effects: the partitioned readings store,
  daily load, backfill, batch upsert, published views.
* ``streaming``  - Structured Streaming jobs over landed batches and the run log.
"""

__version__ = "0.1.0"
