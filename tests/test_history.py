"""Mending the stored history, against plain counts of equal events."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickweave.operators import history as hs
from clickweave.plans import history
from clickweave.schemas import EVENT_SCHEMA
from clickweave.session import fresh_dir
from clickweave.sources.sinks import finished_versions, read_current
from clickweave.sources.tables import read_table, write_events_by_day

KEY = ["event_datetime", "event", "user_id", "client_id", "page", "page_previous", "ecommerce"]


def _count(events):
    return Counter(tuple(repr(r[c]) for c in KEY) for r in events.select(*KEY).collect())


def _days_right(table):
    return table.where((F.col("event_date") != F.to_date("event_datetime"))
                       | (F.col("weekday") != F.date_format("event_datetime", "EEEE"))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catch_up_adds_what_is_missing_once(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    stored, topic = _count(read_table(spark, root, "stored_events")), _count(history.topic_events(spark, root))
    got = history.history_catch_up(spark, root)
    assert got.count() == (stored | topic).total() > stored.total()
    assert got.where("event_date is null").count() == 0


def _events(spark, *rows):
    """Events made up for the test: user, day of January 2026, page and number of copies."""
    made = [(dt.datetime(2026, 1, day, 12), "view", user, None, page, None, "Someday", None)
            for user, day, page, copies in rows for _ in range(copies)]
    return spark.createDataFrame(made, EVENT_SCHEMA)


def test_catch_up_job_checks_each_message_once(spark, monkeypatch):
    seen, topic = spark.sparkContext.accumulator(0), _events(spark, ("a", 5, None, 2), ("b", 6, "/x", 3))

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(history, "topic_events", lambda *_: topic.mapInArrow(counted, topic.schema))
    monkeypatch.setattr(history.c, "stored", lambda *_: _events(spark, ("a", 5, None, 1)))
    assert history.history_catch_up(spark, "unused").count() == 5
    assert seen.value == 5


def test_catch_up_counts_repeats_and_nulls(spark):
    table = fresh_dir(spark, "history")
    write_events_by_day(_events(spark, ("a", 5, None, 2), ("b", 6, "/x", 1), ("c", 9, "/x", 1)), table)
    wanted = _events(spark, ("a", 5, None, 1), ("b", 6, "/x", 3), ("b", 6, None, 1), ("d", 7, "/X", 2000))
    before = _count(spark.read.parquet(table))
    for _ in range(2):
        hs.catch_up(wanted, table)
        assert _count(spark.read.parquet(table)) == before | _count(wanted)
    hs.catch_up(wanted.limit(0), table)
    assert spark.read.parquet(table).where("weekday = 'Someday'").count() == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deduplicated_history(spark, data_root, folder):
    stored = read_table(spark, f"{data_root}/{folder}", "stored_events")
    table = fresh_dir(spark, "clean")
    for version in (1, 2):
        assert history.deduplicate_history(spark, f"{data_root}/{folder}", table).count() == len(_count(stored))
        assert finished_versions(spark, table)[-1] == version
    clean = read_current(spark, table)
    assert _days_right(clean) and _count(clean) == Counter(set(_count(stored)))
    assert _count(hs.distinct_events(clean)) == _count(clean)
    removed = read_current(spark, f"{table}-copies").agg(F.sum("n_removed"), F.sum("n_rows")).first()
    assert tuple(removed) == (stored.count() - clean.count(), stored.count())
