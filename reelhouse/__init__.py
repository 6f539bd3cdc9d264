"""reelhouse: a Spark-native warehouse for film and television catalogue feeds.

The package cleans raw catalogue feeds, ingests them incrementally as
append-only bronze tables, normalises them into silver tables, builds a star
schema with a type-2 title history, and answers analytical and data-quality
questions on top of it. Every step is a DataFrame transformation, so Spark's
optimizer plans and distributes the work.

Layers:

* ``functions``  – column expressions (strict number parsing, code checks, hashes)
* ``operators``  – domain-free DataFrame operators (cleansing, keys, history, profiling)
* ``sources``    – schemas, feed readers and table / CSV sinks
* ``streaming``  – incremental file ingestion with lineage
* ``plans``      – the catalogue's table jobs, analytics and audits
* ``jobs``       – one runnable job per query: ``job(spark, landed_folder)``

``python -m reelhouse`` lists and runs jobs and warehouse refreshes.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
