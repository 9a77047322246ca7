"""Stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickweave.functions import utc_date


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def with_event_date(events: DataFrame) -> DataFrame:
    """Adds ``event_date``, the UTC date of ``event_datetime``."""
    return events.withColumn("event_date", utc_date(F.col("event_datetime")))


def write_events_by_day(events: DataFrame, path: str, mode: str = "append") -> None:
    """Writes events partitioned by ``event_date`` (one folder per UTC day).

    Appends add files to a day's folder and never rewrite existing ones.
    Rows are brought together by day first, so each task writes few day
    folders; adaptive execution splits a busy day over several tasks.
    """
    df = events if "event_date" in events.columns else with_event_date(events)
    (df.hint("rebalance", "event_date")
       .write.mode(mode).partitionBy("event_date").parquet(path))


def scan_days(events: DataFrame, start_day: date | str | None = None, end_day: date | str | None = None) -> DataFrame:
    """The events of an inclusive range of UTC days, with their ``event_date``.

    A table partitioned by ``event_date`` is pruned to those days' folders. Of a
    flat table, only the parts whose event times overlap the range are read.
    """
    day = lambda value, more=0: F.lit(str(value)).cast("date") + F.lit(more)
    midnight = lambda value: F.timestamp_micros(F.unix_date(value).cast("long") * F.lit(86_400_000_000))
    by_day = "event_date" in events.columns
    if start_day is not None:
        events = events.where(F.col("event_date") >= day(start_day) if by_day
                              else F.col("event_datetime") >= midnight(day(start_day)))
    if end_day is not None:
        events = events.where(F.col("event_date") <= day(end_day) if by_day
                              else F.col("event_datetime") < midnight(day(end_day, 1)))
    return events if by_day else with_event_date(events)
