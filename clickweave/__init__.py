"""clickweave: clickstream ingestion, enrichment, spend tracking and purchase
anomaly detection for a web shop, written as Spark DataFrame and Structured
Streaming jobs.

The package is organised by role:

* ``functions``  column expressions shared by every job (trimming, strict
  timestamps, money in exact cents, repeatable hashing);
* ``sources``    readers and writers: stored tables, message streams, sinks;
* ``operators``  DataFrame -> DataFrame transformations, batch or streaming;
* ``streaming``  checkpointed streaming jobs built from the operators;
* ``plans``      ready-made jobs over a folder of tables, one per report.
"""

__all__ = ["schemas", "session"]
