"""tessera: table analytics written as Spark DataFrame plans.

The package is organised by role:

* ``tessera.sources``   explicit schemas, readers, writers and keyed tables.
* ``tessera.functions`` column expressions (text cleaning, parsing, hashing, rounding).
* ``tessera.operators`` reusable DataFrame -> DataFrame operators (profiling,
  aggregation, reshaping, calendars, distributions, regression, recommendation).
* ``tessera.plans``     end-to-end jobs over the raw tables of each domain; every job
  takes ``(spark, base_dir)`` and returns a DataFrame.
* ``tessera.streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
