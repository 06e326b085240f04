"""strata: a Spark-native warehouse that keeps history.

It lands relational extracts in date-partitioned staging, keeps Type 2 slowly
changing dimensions with repeatable surrogate keys, binds every sale to the
dimension versions valid when it happened, and answers historical and
current-state questions over those tables.

Subpackages:

* ``functions`` - column expressions (epoch milliseconds, labels, money).
* ``sources``   - staging reads, Parquet landing, catalog registration,
  JDBC reads and writes, high-water marks.
* ``operators`` - DataFrame -> DataFrame building blocks: dense keys, hot-key
  splitting, the SCD2 merge, point-in-time fact binding, audits.
* ``plans``     - named queries and warehouse jobs over a folder of tables.
* ``streaming`` - the same loads driven by Structured Streaming.
"""

__version__ = "0.1.0"
