"""voltlens: Spark-native analytics for grid demand, utility rates and EV adoption.

The library turns three raw feeds -- hourly balancing-authority readings, utility rates by
ZIP code and EV title/registration transactions -- into typed tables, data-quality
profiles, regional reports and a region-by-year panel that relates demand, price and EV
adoption. Every operator is a lazy ``DataFrame -> DataFrame`` transform built from
``pyspark.sql.functions``; nothing is collected to the Spark driver except bounded
metadata (column names and types) and fitted model coefficients.

Layout:

* ``voltlens.sources``   -- reading the raw tables (Parquet, or the delivered CSV files)
  and writing results.
* ``voltlens.functions`` -- column expressions: lenient parsing, guarded statistics.
* ``voltlens.operators`` -- generic table transforms: cleaning, profiling, imputation,
  regression, growth, ranking and keyed upserts.
* ``voltlens.plans``     -- the domain jobs composed from the operators, one function per
  report, each taking ``(spark, data_dir)``.
* ``voltlens.streaming`` -- Structured Streaming versions of the cleaning, reporting and
  upsert jobs.
* ``voltlens.jobs``      -- batch runs that write every table and report.
"""

__version__ = "0.1.0"
