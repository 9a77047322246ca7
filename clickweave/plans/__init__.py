"""Ready-made jobs over a folder holding the shop's tables
(``event_messages``, ``push_envelopes``, ``stored_events``,
``anomaly_labels``, each as ``<name>.parquet``). Each takes
``(spark, root)`` and returns a DataFrame; jobs with sinks write under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back."""
