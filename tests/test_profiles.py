"""Drift, field profiles and buyers-to-be, against plain statements of their rules."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from clickweave.operators.drift import daily_drift
from clickweave.operators.profile import field_profile
from clickweave.plans import anomaly, reports, shoppers
from clickweave.sources.tables import read_table


def _distance(day, past):
    if not len(day) or not len(past):
        return None
    at = np.concatenate([day, past])
    share = lambda xs: np.searchsorted(np.sort(xs), at, "right") / len(xs)
    return np.abs(share(day) - share(past)).max()


def test_drift_matches_all_numbers(spark):
    rng = np.random.default_rng(1)
    value = lambda: [None, float("nan"), -0.0, 1e12][rng.integers(4)] if rng.random() < 0.2 else float(np.round(rng.normal(3, 4), 1))
    past = [(value(), value()) for _ in range(300)]
    rows = [(f"d{rng.integers(5)}", value(), value()) for _ in range(200)] + [("empty", None, float("nan"))]
    got = daily_drift(spark.createDataFrame(rows, "day string, a double, b double"),
                      spark.createDataFrame(past, "a double, b double"), ("a", "b")).collect()
    there = lambda xs: np.array([x for x in xs if x is not None and x == x])
    assert len(got) == 12
    for r in got:
        i = "ab".index(r.feature)
        own = [x[i + 1] for x in rows if x[0] == r.day]
        assert (r.n_values, r.n_missing) == (len(there(own)), len(own) - len(there(own)))
        assert r.distance == pytest.approx(_distance(there(own), there([x[i] for x in past])))


def test_drift_job(spark, sf001):
    got = anomaly.feature_drift_daily(spark, sf001).collect()
    assert len(got) == 3 * len({r.day for r in got}) > 0 and all(0 <= r.distance <= 1 for r in got)
    first = brute.first_deliveries([(r.seq, r.message_id, r.data) for r in read_table(spark, sf001, "event_messages").collect()])
    bought = [d for _, _, d in first if brute.reject_reason(d) is None and brute.load_object(d)["event"] == "purchase"]
    assert sum(r.n_values + r.n_missing for r in got) == 3 * len(bought)


def test_fields_of_made_up_messages(spark):
    at = lambda day: dt.datetime(2026, 3, day)
    rows = [('{"a":1,"b":[{"c":null},{"c":"x"},2.5]}', at(2)), (' {"a":true,"a":{"é":[]}}\n', at(1)), ("{} {}", at(3)), ("[1]", at(4)),
            (None, at(5)), ('{"a":2}', at(6))]
    got = {(r.path, r.json_type): tuple(r)[2:] for r in field_profile(
        spark.createDataFrame(rows, "data string, publish_time timestamp").repartition(3)).collect()}
    assert got == {
        ("$", "object"): (3, 3, at(1), at(6)), ("$", "invalid"): (3, 3, at(3), at(5)), ("$.a", "number"): (2, 2, at(2), at(6)),
        ("$.a", "object"): (1, 1, at(1), at(1)), ("$.a.é", "list"): (1, 1, at(1), at(1)), ("$.b", "list"): (1, 1, at(2), at(2)),
        ("$.b[]", "object"): (1, 2, at(2), at(2)), ("$.b[]", "number"): (1, 1, at(2), at(2)),
        ("$.b[].c", "null"): (1, 1, at(2), at(2)), ("$.b[].c", "string"): (1, 1, at(2), at(2))}


def test_profile_covers_all_messages(spark, odd):
    rows = reports.raw_field_profile(spark, odd).where("path = '$'").agg(F.sum("n_messages")).first()[0]
    assert rows == read_table(spark, odd, "event_messages").count()


def _order_share(rows, key):
    """The chance that a buyer comes before a non-buyer by ``key``, ties counting half."""
    groups = defaultdict(lambda: [0, 0])
    for r in rows:
        groups[key(r)][r.bought] += 1
    below = won = 0
    for _, (no, yes) in sorted(groups.items()):
        won += yes * (below + no / 2)
        below += no
    return won / below / sum(r.bought for r in rows)


def test_next_week_buyers(spark, data_root):
    root = f"{data_root}/sf0.1"
    events = read_table(spark, root, "stored_events")
    got = shoppers.next_week_buyers(spark, root).collect()
    cutoff = "event_datetime < '2026-02-23'"
    seen = {r.user_id: r["count"] for r in events.where(cutoff).groupBy("user_id").count().collect()}
    assert {r.user_id for r in got} == set(seen) and all(0 <= r.score <= 1 for r in got)
    bought = sum(r.bought for r in got)
    assert abs(sum(r.score for r in got) - bought) / len(got) <= 0.1
    assert _order_share(got, lambda r: r.score) >= _order_share(got, lambda r: seen[r.user_id]) - 0.02


def test_buyers_learn_nothing_from_later_rows(spark, sf001):
    from clickweave.operators import buyers
    events, cutoff = read_table(spark, sf001, "stored_events"), dt.date(2026, 2, 16)
    scores = [{r.user_id: round(r.score, 9) for r in buyers.score_buyers(e, cutoff, buyers.fit_buyers(e, cutoff)).collect()}
              for e in (events, events.where("event_datetime < '2026-02-16'").repartition(3))]
    assert scores[0] == scores[1]
    assert buyers.fit_buyers(events, dt.date(2025, 1, 1)) is None
    assert buyers.score_buyers(events, cutoff, None).where("score <> 0.5").count() == 0
