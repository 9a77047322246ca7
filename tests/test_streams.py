"""Streaming jobs over several micro-batches and across a restart, checked
against plain-Python statements of the same rules."""

import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import brute
from clickweave.schemas import ENVELOPE_SCHEMA, ITEM_VIEW_SCHEMA, MESSAGE_SCHEMA
from clickweave.sources.stream import envelope_source, stream_source
from clickweave.sources.tables import read_table
from clickweave.streaming import jobs
from clickweave.streaming.common import await_all, latest_versions, read_versions, run_stages

N_FILES = 4


def _split(spark, df, order: str, parts: int) -> str:
    """Writes the table as ``parts`` files in ``order`` (one per micro-batch)."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    rows = df.orderBy(order).collect()
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


@pytest.fixture(scope="module")
def topic(spark, sf001):
    m = read_table(spark, sf001, "event_messages").select(*[f.name for f in MESSAGE_SCHEMA])
    return _split(spark, m, "seq", N_FILES), m.collect()


def _src(spark, folder):
    return stream_source(spark, folder + "/*", max_files_per_trigger=1)


def _out():
    return tempfile.mkdtemp(prefix="stream-out-")


def _first(rows):
    return brute.first_deliveries([(r.seq, r.message_id, r.data) for r in rows])


def test_spend_panes_stream_equals_rules(spark, topic):
    folder, rows = topic
    out = _out()
    await_all([jobs.spend_panes_query(_src(spark, folder), f"{out}/t", f"{out}/ck")])
    got = collections.Counter((r.user_id, r.n_purchases, round(r.summed_value, 2))
                              for r in jobs.read_panes(spark, f"{out}/t").collect())
    state, want = {}, collections.Counter()
    for seq, _, data in _first(rows):
        p = brute.purchase_of(data)
        if p is None:
            continue
        n, c = state.get(p[0], (0, 0))
        n, c = n + 1, c + brute.cents(p[1])
        state[p[0]] = (n, c)
        if n % 10 == 0:
            want[(p[0], n, round(c / 100, 2))] += 1
    assert got == want
    assert sum(got.values()) == sum(n // 10 for n, _ in state.values())


def test_spend_panes_survive_restart(spark, topic):
    """Stopping after some files and restarting from the checkpoint gives the
    same panes, each written once."""
    folder, _ = topic
    full = _out()
    await_all([jobs.spend_panes_query(_src(spark, folder), f"{full}/t", f"{full}/ck")])
    partial_src = tempfile.mkdtemp(prefix="stream-src-")
    out = _out()
    names = sorted(os.listdir(folder))
    for i, name in enumerate(names):
        os.symlink(f"{folder}/{name}", f"{partial_src}/{name}")
        if i in (0, len(names) - 1):
            await_all([jobs.spend_panes_query(_src(spark, partial_src), f"{out}/t", f"{out}/ck")])
    a, b = jobs.read_panes(spark, f"{full}/t"), jobs.read_panes(spark, f"{out}/t")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_raw_landing_once_per_message(spark, topic):
    folder, rows = topic
    out = _out()
    await_all([jobs.land_raw(_src(spark, folder), f"{out}/t", f"{out}/ck")])
    got = collections.Counter(r.data for r in spark.read.parquet(f"{out}/t").collect())
    assert got == collections.Counter(d for _, _, d in _first(rows))


def test_item_views_stream_equals_batch(spark, topic, sf001):
    from clickweave.operators import messages as msg
    folder, _ = topic
    out = _out()
    await_all(jobs.item_views_queries(_src(spark, folder), f"{out}/t", f"{out}/r", f"{out}/ck"))
    got = spark.read.schema(ITEM_VIEW_SCHEMA).parquet(f"{out}/t")
    want = msg.flatten_item_views(msg.with_wire(msg.first_deliveries(read_table(spark, sf001, "event_messages"))))
    want = want.select(*[F.col(f.name).cast(f.dataType) for f in ITEM_VIEW_SCHEMA])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejects = spark.read.parquet(f"{out}/r")
    assert rejects.where("reject_reason != 'no_items'").count() == 0


def test_user_spend_stream(spark, topic):
    folder, rows = topic
    out = _out()
    await_all([jobs.user_spend_query(_src(spark, folder), f"{out}/t", f"{out}/ck")])
    got = {r.user_id: (r.n_purchases, round(r.summed_value, 2))
           for r in latest_versions(read_versions(spark, f"{out}/t"), ["user_id"]).collect()}
    want = {}
    for _, _, data in _first(rows):
        p = brute.purchase_of(data)
        if p:
            n, c = want.get(p[0], (0, 0))
            want[p[0]] = (n + 1, c + brute.cents(p[1]))
    assert got == {u: (n, round(c / 100, 2)) for u, (n, c) in want.items()}


def test_purchases_per_minute_stream(spark, topic):
    folder, rows = topic
    out = _out()
    await_all([jobs.purchases_per_minute_query(_src(spark, folder), f"{out}/t", f"{out}/ck")])
    got = {r.window_start: (r.n_purchases, round(r.summed_value, 2))
           for r in latest_versions(read_versions(spark, f"{out}/t"), ["window_start"])
           .select(F.date_format("window_start", "yyyy-MM-dd HH:mm:ss").alias("window_start"),
                   "n_purchases", "summed_value").collect()}
    want = {}
    for _, _, data in _first(rows):
        p = brute.purchase_of(data)
        t = brute.parse_time(brute.load_object(data).get("event_datetime")) if p else None
        if p and t:
            k = t.replace(second=0).strftime("%Y-%m-%d %H:%M:%S")
            n, c = want.get(k, (0, 0))
            want[k] = (n + 1, c + brute.cents(p[1]))
    assert got == {k: (n, round(c / 100, 2)) for k, (n, c) in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrich_stream_once_per_message(spark, data_root, folder):
    env = read_table(spark, f"{data_root}/{folder}", "push_envelopes").select(*[f.name for f in ENVELOPE_SCHEMA])
    folder = _split(spark, env, "seq", 3)
    out = _out()
    src = envelope_source(spark, folder + "/*", max_files_per_trigger=1)
    run_stages(jobs.push_stages(src, out))
    kept, refused = set(), 0
    for r in sorted(env.collect()):
        mid, text, reason = brute.decode_body(r.body)
        reason = reason or brute.reject_reason(text)
        if reason:
            refused += 1
            continue
        kept.add(mid if mid is not None else f"seq:{r.seq}")
    assert spark.read.parquet(f"{out}/events").count() == len(kept)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == refused
    events = spark.read.parquet(f"{out}/events")
    assert events.where(F.col("event_date") != F.to_date("event_datetime")).count() == 0


def _restart_equals_full(spark, folder, run, read):
    """Runs the job over all files at once, and again file by file with a
    stop after the first and the last file; both must write the same rows."""
    full = _out()
    run(folder + "/*", full)
    partial_src = tempfile.mkdtemp(prefix="stream-src-")
    out = _out()
    names = sorted(os.listdir(folder))
    for i, name in enumerate(names):
        os.symlink(f"{folder}/{name}", f"{partial_src}/{name}")
        if i in (0, len(names) - 1):
            run(partial_src + "/*", out)
    a, b = read(full), read(out)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_item_views_restart(spark, topic):
    folder, _ = topic
    _restart_equals_full(
        spark, folder,
        lambda src, out: await_all(jobs.item_views_queries(stream_source(spark, src, 1), f"{out}/t", f"{out}/r", f"{out}/ck")),
        lambda out: spark.read.schema(ITEM_VIEW_SCHEMA).parquet(f"{out}/t"))


def test_enrich_restart(spark, sf001):
    env = read_table(spark, sf001, "push_envelopes").select(*[f.name for f in ENVELOPE_SCHEMA])
    folder = _split(spark, env, "seq", 3)
    _restart_equals_full(
        spark, folder,
        lambda src, out: run_stages(jobs.push_stages(envelope_source(spark, src, 1), out)),
        lambda out: spark.read.parquet(f"{out}/events").select("event_datetime", "event", "user_id",
                                                          F.to_json("ecommerce").alias("e")))


def test_user_spend_with_compaction(spark, topic):
    """Compacting the per-batch totals between runs changes nothing that
    readers see, and later batches still win over the snapshot."""
    from clickweave.streaming.common import compact_versions
    folder, _ = topic
    full = _out()
    await_all([jobs.user_spend_query(_src(spark, folder), f"{full}/t", f"{full}/ck")])
    want = latest_versions(read_versions(spark, f"{full}/t"), ["user_id"])

    partial_src = tempfile.mkdtemp(prefix="stream-src-")
    out = _out()
    names = sorted(os.listdir(folder))
    for i, name in enumerate(names):
        os.symlink(f"{folder}/{name}", f"{partial_src}/{name}")
        if i == 1:
            await_all([jobs.user_spend_query(_src(spark, partial_src), f"{out}/t", f"{out}/ck")])
            assert compact_versions(spark, f"{out}/t", ["user_id"]) is not None
    await_all([jobs.user_spend_query(_src(spark, partial_src), f"{out}/t", f"{out}/ck")])
    got = latest_versions(read_versions(spark, f"{out}/t"), ["user_id"])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert os.path.isdir(f"{out}/t/_snapshots")


@pytest.mark.parametrize("n,cuts", [(9, [4]), (10, [9]), (19, [3, 10]), (20, [10]), (25, [1, 2, 19])])
def test_pane_counts_whatever_the_batches(spark, n, cuts):
    """A user with n purchases gets floor(n / 10) panes, however the purchases
    are cut into micro-batches, each with the running total so far."""
    import datetime as dt
    import json
    # Made-up purchase messages for one user, values 1.10, 2.10, ...
    rows = []
    for i in range(n):
        body = {"event_datetime": "2026-03-02 10:00:00", "event": "purchase", "user_id": "U1",
                "ecommerce": {"purchase": {"value": round(i + 1.1, 2)}}}
        rows.append((i, f"m{i}", dt.datetime(2026, 3, 2, 10, 0, i % 60), json.dumps(body)))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    bounds = [0, *cuts, n]
    for k in range(len(bounds) - 1):
        part = rows[bounds[k]:bounds[k + 1]]
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{k:03d}")
    out = _out()
    await_all([jobs.spend_panes_query(_src(spark, folder), f"{out}/t", f"{out}/ck")])
    got = sorted((r.n_purchases, round(r.summed_value, 2)) for r in jobs.read_panes(spark, f"{out}/t").collect())
    want = [(m, round(sum(i + 1.1 for i in range(m)), 2)) for m in range(10, n + 1, 10)]
    assert got == want


def _purchases_made_up(spark, rows):
    """A topic of purchases made up for the test: (event time, user, value, publish time)."""
    import datetime as dt
    import json
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for k, (at, user, value, published) in enumerate(rows):
        body = json.dumps({"event_datetime": at, "event": "purchase", "user_id": user,
                           "ecommerce": {"purchase": {"value": value}}})
        row = (k, f"m{k}", dt.datetime.fromisoformat(published), body)
        spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{k:03d}")
    return folder


def test_no_purchase_is_lost_to_time_size_or_type(spark):
    """Late publishing, a client clock in 2099 and huge values cost no purchase;
    a user id that is no string doesn't count."""
    folder = _purchases_made_up(spark, [
        ("2026-03-02 10:00:10", "U1", 1.1, "2026-03-12 10:00:00"),
        ("2099-01-01 00:00:00", "U1", 2.0, "2026-03-12 10:00:01"),
        ("2026-03-02 10:00:20", "U1", 1e17, "2026-03-01 10:00:00"),
        ("2026-03-02 10:00:30", 42, 5.0, "2026-03-12 10:00:02"),
        ("2026-03-02 10:00:40", "U2", 3.0, "2026-02-01 10:00:00"),
    ])
    one_by_one = lambda: stream_source(spark, f"{folder}/*", max_files_per_trigger=1)
    out = _out()
    await_all([jobs.user_spend_query(one_by_one(), f"{out}/spend", f"{out}/ck1"),
               jobs.purchases_per_minute_query(one_by_one(), f"{out}/minutes", f"{out}/ck2"),
               jobs.land_raw(one_by_one(), f"{out}/raw", f"{out}/ck3")])
    spend = latest_versions(read_versions(spark, f"{out}/spend"), ["user_id"]).collect()
    assert {(r.user_id, r.n_purchases, r.summed_value) for r in spend} == {("U1", 3, 1e17 + 3.1), ("U2", 1, 3.0)}
    minutes = latest_versions(read_versions(spark, f"{out}/minutes"), ["window_start"]).collect()
    assert sorted(r.n_purchases for r in minutes) == [1, 3]
    assert spark.read.parquet(f"{out}/raw").count() == 5


def _messages_made_up(spark, batches, schema=MESSAGE_SCHEMA):
    """A topic of purchases made up for the test, one file a batch: (seq, message id, user, value)."""
    import datetime as dt
    import json
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for k, rows in enumerate(batches):
        made = [(seq, f"m{mid}", dt.datetime(2026, 3, 2), json.dumps(
            {"event": "purchase", "user_id": user, "ecommerce": {"purchase": {"value": value}}})) for seq, mid, user, value in rows]
        if "batch" in schema.fieldNames():
            made = [(r[0], k, *r[1:]) for r in made]
        spark.createDataFrame(made, schema).coalesce(1).write.parquet(f"{folder}/part-{k:03d}")
    return folder


@pytest.mark.parametrize("later_copy_at", [0, 11])
def test_a_copy_counts_at_its_smaller_seq(spark, later_copy_at):
    """Purchases 1 to 12; the first comes twice in one batch, its later copy standing before or behind the others."""
    rows = [(i, i, "u", i) for i in range(1, 13)]
    rows.insert(later_copy_at, (20, 1, "u", 1))
    folder, out = _messages_made_up(spark, [rows, [(30, 2, "u", 2)]]), _out()
    await_all([jobs.spend_panes_query(_src(spark, folder), f"{out}/t", f"{out}/ck")])
    assert [tuple(r) for r in jobs.read_panes(spark, f"{out}/t").collect()] == [("u", 10, 55.0)]


def test_panes_of_one_heavy_user_over_many_batches(spark, monkeypatch):
    """Totals are carried on through chunks, batches and snapshots of the totals."""
    monkeypatch.setattr(jobs, "TOTALS_KEPT", 2)
    batches = [[(b * 25_000 + i * 900, b * 27 + i, "u" if i % 9 else "v", 1.25) for i in range(27)] for b in range(5)]
    folder, out = _messages_made_up(spark, batches), _out()
    await_all([jobs.spend_panes_query(_src(spark, folder), f"{out}/t", f"{out}/ck")])
    got = sorted(tuple(r) for r in jobs.read_panes(spark, f"{out}/t").collect())
    assert got == [("u", n, 1.25 * n) for n in range(10, 121, 10)] + [("v", 10, 12.5)]
    assert os.path.isdir(f"{out}/t/_totals/_snapshots")


def test_late_deliveries_are_kept(spark):
    """Deliveries made up for the test: one was received weeks before the others, one is a copy of it, one is refused."""
    import base64
    import datetime as dt
    import json
    event = {"event_datetime": "2026-03-02 10:00:00", "event": "view_item", "user_id": "u"}
    body = lambda mid: json.dumps({"message": {"data": base64.b64encode(json.dumps(event).encode()).decode(), "messageId": mid}})
    rows = [(1, dt.datetime(2026, 3, 25), 1, body("a")), (2, dt.datetime(2026, 3, 2), 1, body("b")),
            (3, dt.datetime(2026, 3, 26), 1, body("b")), (4, dt.datetime(2026, 1, 1), 1, "{}"), (5, dt.datetime(2026, 3, 1), 1, body(None))]
    folder, out = tempfile.mkdtemp(prefix="stream-src-"), _out()
    for k, row in enumerate(rows):
        spark.createDataFrame([row], ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{k}")
    run_stages(jobs.push_stages(envelope_source(spark, f"{folder}/*", 1), out))
    assert spark.read.parquet(f"{out}/events").count() == 3
    assert [(r.seq, r.body, r.reject_reason) for r in spark.read.parquet(f"{out}/rejects").collect()] == [(4, "{}", "bad_envelope")]


def test_live_scoring_takes_what_arrives_later(spark, sf001):
    """Messages that arrive while the job runs, and after a restart, are stored and scored once."""
    from clickweave.operators import conform, messages
    from clickweave.plans import anomaly
    topic, history, out = read_table(spark, sf001, "event_messages"), read_table(spark, sf001, "stored_events"), _out()
    source = lambda: stream_source(spark, f"{out}/topic")
    parts = [topic.where(f"seq % 3 = {k}") for k in range(3)]
    parts[0].write.parquet(f"{out}/topic")
    queries = anomaly.start_live_scoring(source(), history, f"{out}/tables")
    for k in range(3):
        if k:
            parts[k].write.mode("append").parquet(f"{out}/topic")
        if k == 2:
            for q in queries:
                q.stop()
            queries = anomaly.start_live_scoring(source(), history, f"{out}/tables")
        for q in queries:
            q.processAllAvailable()
    for q in queries:
        q.stop()
    checked = conform.with_conformed(messages.first_deliveries(topic), "data")
    scored = spark.read.parquet(f"{out}/tables/scored")
    bought = checked.where("event = 'purchase'")
    assert {r.message_id for r in scored.collect()} == {r.message_id for r in bought.collect()}
    assert scored.count() == bought.count() and scored.where("anomaly").count() > 0
    assert spark.read.parquet(f"{out}/tables/events").count() == checked.where("reject_reason is null").count()
    assert spark.read.parquet(f"{out}/tables/rejects").count() == checked.where("reject_reason is not null").count()


def test_broker_records_become_messages(spark):
    import datetime as dt
    from clickweave.schemas import BROKER_SCHEMA
    from clickweave.sources.stream import broker_messages
    at = dt.datetime(2026, 3, 2, 1, 2, 3, 456000)
    rows = [(0, 0, at, "a", " {é} ".encode()), (1023, 0, at, "a", b""), (0, 1, at, None, None)]
    got = broker_messages(spark.createDataFrame(rows, BROKER_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(0, "a", at, " {é} "), (1023, "a", at, ""), (1024, None, at, None)]
    with pytest.raises(Exception, match="partition 1024 is not below 1024"):
        broker_messages(spark.createDataFrame([(1024, 0, at, "a", b"")], BROKER_SCHEMA)).collect()
