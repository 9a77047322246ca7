"""Jobs that mend the stored events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import conform, history, messages
from clickweave.plans import common as c
from clickweave.session import fresh_dir, stored
from clickweave.sources.sinks import read_current, write_new_version
from clickweave.sources.tables import write_events_by_day


def topic_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed events of the topic, each message once."""
    accepted = conform.accepted_events(c.messages(spark, root), keep=["message_id", "seq"])
    return messages.first_by_message(accepted).drop("message_id", "seq")


def history_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """After an outage: the stored history by day, with the topic's events that it lacked. The second run adds nothing."""
    table = fresh_dir(spark, "events_by_day")
    write_events_by_day(c.stored(spark, root), table)
    wanted = stored(topic_events(spark, root), "topic_events")  # checking the bodies is most of the work
    for _ in range(2):
        history.catch_up(wanted, table)
    return c.events_with_json(spark.read.parquet(table), extra=["event_date"])


def deduplicate_history(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The stored history without its repeated events, as a new version of a day-partitioned table.

    Readers see the old version until the new one is complete. How many copies each day lost is kept beside it.
    """
    events = c.stored(spark, root)
    table_dir = table_dir or fresh_dir(spark, "clean_history")
    write_new_version(history.distinct_events(events), table_dir, by_day=True)
    write_new_version(history.copies_removed(events), f"{table_dir}-copies")
    return c.events_with_json(read_current(spark, table_dir), extra=["event_date"])
