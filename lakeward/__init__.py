"""lakeward: keep a date-partitioned data lake complete and correct on Spark.

The library ingests warehouse tables, analytics shards, landed CSV and JSON
files; rebuilds and repairs daily ODS partitions; reconciles sources with
their copies; exports compressed extracts; keeps serving tables current with
Structured Streaming; and expires old rows by policy.

Layout:

* ``lakeward.functions``  column expressions shared by the operators
* ``lakeward.sources``    table schemas, readers and exact-round-trip formats
* ``lakeward.operators``  DataFrame-in, DataFrame-out building blocks
* ``lakeward.streaming``  Structured Streaming jobs and their batch twins
* ``lakeward.plans``      runnable jobs of ``(spark, root, **params)``
"""

__version__ = "0.1.0"
