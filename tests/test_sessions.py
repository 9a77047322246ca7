"""Sessions checked against a plain sort-and-scan per user, including gaps
that cross chunk boundaries."""

import collections
import datetime as dt

import pytest

from clickweave.operators.sessions import sessionize, sessions_per_user_daily
from clickweave.sources.tables import read_table


def brute_sessions(rows, gap=1800):
    by_user = collections.defaultdict(list)
    for u, t in rows:
        by_user[u].append(t)
    out = {}
    for u, ts in by_user.items():
        ts.sort()
        n, prev = 0, None
        for t in ts:
            if prev is None or (t - prev).total_seconds() > gap:
                n += 1
            out.setdefault(u, []).append((t, n))
            prev = t
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_match_scan(spark, data_root, folder):
    events = read_table(spark, f"{data_root}/{folder}", "stored_events").select("user_id", "event_datetime")
    rows = [(r.user_id, r.event_datetime) for r in events.collect()]
    want = brute_sessions(rows)
    got = collections.defaultdict(list)
    for r in sessionize(events).collect():
        got[r.user_id].append((r.event_datetime, r.session_no))
    assert {u: sorted(v) for u, v in got.items()} == {u: sorted(v) for u, v in want.items()}
    daily = sessions_per_user_daily(events).collect()
    assert sum(r.n_events for r in daily) == len(rows)
    assert sum(r.n_sessions for r in daily) == sum(max(n for _, n in v) for v in want.values())


def test_gap_across_chunks(spark):
    # Made-up events: idle gaps just under and over 30 minutes, across hour boundaries.
    t0 = dt.datetime(2026, 3, 2, 9, 50, 0)
    times = [t0, t0 + dt.timedelta(minutes=29), t0 + dt.timedelta(minutes=58),
             t0 + dt.timedelta(minutes=89), t0 + dt.timedelta(hours=5)]
    df = spark.createDataFrame([("u", t) for t in times], "user_id string, event_datetime timestamp")
    got = sorted((r.event_datetime, r.session_no) for r in sessionize(df).collect())
    assert [n for _, n in got] == [1, 1, 1, 2, 3]
