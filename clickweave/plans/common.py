"""Table access shared by the plans."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickweave.schemas import BATCHED_SCHEMA
from clickweave.sources.stream import envelope_source, stream_source
from clickweave.sources.tables import read_table, table_path


def streamable(path: str) -> str:
    """A path the file stream source can watch: a folder as is, a single file
    as a glob matching only that file."""
    local = path.removeprefix("file:")
    if local.startswith("/") and os.path.isfile(local):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The message topic table."""
    return read_table(spark, root, "event_messages")


def envelopes(spark: SparkSession, root: str) -> DataFrame:
    """The push deliveries table."""
    return read_table(spark, root, "push_envelopes")


def stored(spark: SparkSession, root: str) -> DataFrame:
    """The stored events table."""
    return read_table(spark, root, "stored_events")


def labels(spark: SparkSession, root: str) -> DataFrame:
    """The labelled purchases table."""
    return read_table(spark, root, "anomaly_labels")


def message_stream(spark: SparkSession, root: str) -> DataFrame:
    """The message topic table read as a stream."""
    return stream_source(spark, streamable(table_path(root, "event_messages")))


def batched(spark: SparkSession, root: str) -> DataFrame:
    """The messages whose micro-batches arrive out of turn."""
    return read_table(spark, root, "batched_messages")


def batched_stream(spark: SparkSession, root: str) -> DataFrame:
    """The same messages read as a stream, with the number of their ``batch``."""
    return stream_source(spark, streamable(table_path(root, "batched_messages")), schema=BATCHED_SCHEMA)


def envelope_stream(spark: SparkSession, root: str) -> DataFrame:
    """The push deliveries table read as a stream."""
    return envelope_source(spark, streamable(table_path(root, "push_envelopes")))


def ecommerce_json(col: str = "ecommerce") -> Column:
    """Nested ecommerce as JSON text."""
    return F.to_json(F.col(col)).alias("ecommerce_json")


EVENT_TEXT_COLUMNS = ["event_datetime", "event", "user_id", "client_id", "page", "page_previous",
                      "weekday"]


def events_with_json(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Events with nested ecommerce returned as JSON text."""
    return df.select(*EVENT_TEXT_COLUMNS, ecommerce_json(), *(extra or []))
