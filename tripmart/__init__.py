"""tripmart: taxi and for-hire trip analytics on Apache Spark.

Raw monthly trip files are landed, conformed to declared schemas, deduplicated,
typed, joined to the zone dimension and summed into marts, with data-quality
checks alongside. Every step is a DataFrame transformation, so Catalyst plans
the whole build and Spark runs it on any cluster size.

Sub-packages:

* ``functions``  column expressions (trip keys, casts, labels, base ids)
* ``operators``  DataFrame -> DataFrame building blocks (dedupe, zone joins,
  unions, checks, graph algorithms, estimators)
* ``sources``    readers and writers (Parquet, CSV, JDBC, the lake, raw tables)
* ``plans``      the models users query (staging, facts, marts, audits, models)
* ``streaming``  Structured Streaming versions of ingestion and marts
"""

__version__ = "0.1.0"
