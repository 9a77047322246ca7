"""Message streams.

The topic is modelled as a folder of Parquet files with the message schema.
Records of a partitioned broker, whatever they are read with, become such
messages with :func:`broker_messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from clickweave.schemas import ENVELOPE_SCHEMA, MESSAGE_SCHEMA


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """The topic as an unbounded stream with its declared schema: seq,
    message_id, publish_time, data. Nothing is inferred from the data."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def envelope_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Push deliveries as a stream: seq, received_at, delivery_attempt, body."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def broker_messages(records: DataFrame, most_partitions: int = 1024) -> DataFrame:
    """A partitioned broker's records, batch or stream, as messages: seq, message_id, publish_time, data.

    ``records`` has ``partition``, ``offset``, ``timestamp``, ``key`` and ``value``, as Spark's Kafka source names them.
    Offsets repeat across partitions, so ``seq`` joins both numbers: it is unique for up to
    ``most_partitions`` and rises with the offset in each. Records with a higher partition fail the job.
    Nothing is removed, and bodies are not looked at.
    """
    partition = F.when(F.col("partition") < most_partitions, F.col("partition")).otherwise(
        F.raise_error(F.format_string("partition %d is not below %d", "partition", F.lit(most_partitions))))
    return records.select(
        (F.col("offset") * most_partitions + partition).cast("long").alias("seq"), F.col("key").cast("string").alias("message_id"),
        F.col("timestamp").alias("publish_time"), F.col("value").cast("string").alias("data"))
