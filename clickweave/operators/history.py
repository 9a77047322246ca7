"""Keeping the stored events table whole: what is missing from it, and what stands in it twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickweave.functions import utc_date, weekday_name
from clickweave.operators.conform import TYPED_COLUMNS
from clickweave.sources.tables import scan_days, write_events_by_day

# All that makes an event; its weekday follows from the time.
EVENT_KEY = [c for c in TYPED_COLUMNS if c != "weekday"]


def with_weekday(events: DataFrame) -> DataFrame:
    """``events`` with the English name and the date of their UTC day."""
    time = F.col("event_datetime")
    return events.select("event_datetime", *EVENT_KEY[1:-1], weekday_name(time).alias("weekday"), "ecommerce",
                         utc_date(time).alias("event_date"))


def missing_events(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """What ``stored`` lacks until each distinct event stands there at least as often as in ``wanted``.

    Events are the same when all columns but ``weekday`` are, at every depth, a null
    equalling a null. Both sides are counted together, so an event that repeats very often is
    one row per task before it is shuffled.
    """
    side = lambda events, sign: events.select(*EVENT_KEY, F.lit(sign).cast("long").alias("_times"))
    short = side(wanted, 1).unionByName(side(stored, -1)).groupBy(*EVENT_KEY).agg(F.sum("_times").alias("_times"))
    copies = short.where("_times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_times")))
    return with_weekday(copies)


def catch_up(wanted: DataFrame, table: str) -> None:
    """Appends to a table partitioned by ``event_date`` the events of ``wanted`` that it lacks.

    May be repeated at any time, also after it was stopped half-way: it adds only what is
    still missing. Only the days that ``wanted`` covers are read. No stored row is changed.
    """
    spark = wanted.sparkSession
    first, last = wanted.agg(*(utc_date(f("event_datetime")) for f in (F.min, F.max))).first()
    if first is not None:
        stored = scan_days(spark.read.parquet(table), first, last)
        write_events_by_day(missing_events(wanted, stored), table)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct event, with the weekday of its time, whatever was stored."""
    return with_weekday(events.select(*EVENT_KEY).distinct())


def copies_removed(events: DataFrame) -> DataFrame:
    """For each UTC day how many rows :func:`distinct_events` leaves out: ``event_date``, ``n_rows``, ``n_removed``."""
    each = events.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy(utc_date(F.col("event_datetime")).alias("event_date")).agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_removed"))
