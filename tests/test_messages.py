"""Message-level jobs checked row by row against plain-Python statements of
the same rules, on the sample tables and on the table with odd rows."""

import base64
import json

import pytest

import brute
from clickweave.operators import conform as cf
from clickweave.operators import messages as msg
from clickweave.plans import ingest
from clickweave.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_reasons(spark, data_root, folder):
    m = read_table(spark, f"{data_root}/{folder}", "event_messages")
    got = {r.seq: r.reject_reason for r in cf.conform_events(m).select("seq", "reject_reason").collect()}
    want = {r.seq: brute.reject_reason(r.data) for r in m.select("seq", "data").collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_events_leaves(spark, data_root, folder):
    m = read_table(spark, f"{data_root}/{folder}", "event_messages")
    got = {r.seq: r for r in msg.parse_events(m).collect()}
    for r in m.select("seq", "data").collect():
        obj = brute.load_object(r.data) or {}
        row = got[r.seq]
        for f in ["event_datetime", "event", "user_id", "client_id", "page", "page_previous", "weekday"]:
            assert row[f] == brute.leaf_text(obj.get(f)), (r.seq, f)
        ec = obj.get("ecommerce")
        assert (row.ecommerce_json is None) == (ec is None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrich_weekday(spark, data_root, folder):
    m = read_table(spark, f"{data_root}/{folder}", "event_messages")
    got = {r.seq: (r.event_datetime, r.weekday) for r in cf.enrich_weekday(m).collect()}
    want = {}
    for r in m.select("seq", "data").collect():
        obj = brute.load_object(r.data)
        if obj is not None:
            sent = brute.leaf_text(obj.get("event_datetime"))
            want[r.seq] = (sent, brute.weekday(obj.get("event_datetime")))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_item_views_first_item(spark, data_root, folder):
    m = read_table(spark, f"{data_root}/{folder}", "event_messages")
    got = {r.seq: r for r in ingest.flatten_item_views(spark, f"{data_root}/{folder}").collect()}
    want = {}
    for r in m.select("seq", "data").collect():
        obj = brute.load_object(r.data)
        if obj is None or obj.get("event") != "view_item":
            continue
        items = (obj.get("ecommerce") or {}).get("items") if isinstance(obj.get("ecommerce"), dict) else None
        if not items:
            continue
        want[r.seq] = items[0]
    assert set(got) == set(want)
    for seq, first in want.items():
        for f in ["item_name", "item_id", "price", "quantity", "item_brand", "item_variant"]:
            assert got[seq][f] == brute.leaf_text(first.get(f)), (seq, f)


@pytest.mark.parametrize("folder", FOLDERS)
def test_purchase_values(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r.seq: (r.user_id, r.value) for r in ingest.purchase_values(spark, root).collect()}
    m = read_table(spark, root, "event_messages")
    want = {}
    for r in m.select("seq", "data").collect():
        obj = brute.load_object(r.data)
        if obj is None or obj.get("event") != "purchase":
            continue
        ec = obj.get("ecommerce") if isinstance(obj.get("ecommerce"), dict) else {}
        p = ec.get("purchase") if isinstance(ec.get("purchase"), dict) else {}
        t = brute._num_text(p.get("value")) if p.get("value") is not None else None
        want[r.seq] = (brute.leaf_text(obj.get("user_id")), float(t) if t is not None else None)
    assert got == want


@pytest.mark.parametrize("name", ["view_item", "add_to_cart", "purchase"])
def test_filters_are_exact(spark, sf001, name):
    parsed = msg.parse_events(read_table(spark, sf001, "event_messages"))
    got = {r.seq for r in msg.events_named(parsed, name).collect()}
    want = {r.seq for r in read_table(spark, sf001, "event_messages").collect()
            if (brute.load_object(r.data) or {}).get("event") == name}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_events_round_trip(spark, data_root, folder):
    """Serialised stored events are accepted and give back the same rows."""
    from pyspark.sql import functions as F
    from clickweave.operators.serialize import events_to_messages
    stored = read_table(spark, f"{data_root}/{folder}", "stored_events")
    bodies = events_to_messages(stored).withColumn("seq", F.monotonically_increasing_id())
    back = cf.accepted_events(bodies)
    assert back.count() == stored.count()
    cols = ["event_datetime", "event", "user_id", "client_id", "page", "page_previous"]
    a = stored.select(*cols, F.to_json("ecommerce").alias("e"))
    b = back.select(*cols, F.to_json("ecommerce").alias("e"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert back.where(F.col("weekday") != F.date_format("event_datetime", "EEEE")).count() == 0


def test_golden_and_odd_bodies(spark):
    # Made-up bodies for the test, one per rule.
    good = {"event_datetime": "2020-11-16 22:59:59", "event": "view_item", "user_id": "U1",
            "ecommerce": {"items": [{"item_id": "67890", "price": 33.75, "quantity": 1}]}}
    cases = [
        (json.dumps(good), None),
        ("  \n" + json.dumps(good) + "\n", None),
        (json.dumps({**good, "event_datetime": "2020-1-6 2:5:9"}), None),
        (json.dumps({**good, "event_datetime": "2020-11-16T20:59:59"}), "bad_datetime"),
        (json.dumps({**good, "event_datetime": "2021-02-30 10:00:00"}), "bad_datetime"),
        (json.dumps({**good, "event_datetime": "2020-11-16 22:59:59.5"}), "bad_datetime"),
        (json.dumps({k: v for k, v in good.items() if k != "user_id"}), "missing_required"),
        (json.dumps({**good, "event": None}), "missing_required"),
        (json.dumps(good)[:-3], "bad_json"),
        ("[" + json.dumps(good) + "]", "bad_json"),
        ("", "bad_json"),
        (json.dumps({**good, "ecommerce": {"items": [{"item_id": "abc"}]}}), "bad_type"),
        (json.dumps({**good, "ecommerce": {"items": [{"quantity": 1.5}]}}), "bad_type"),
        (json.dumps({**good, "extra": 1}), "unknown_field"),
        (json.dumps({**good, "ecommerce": {"items": [{"item_id": "1", "colour": "red"}]}}), "unknown_field"),
    ]
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(cases)], "seq bigint, data string")
    got = {r.seq: r.reject_reason for r in cf.conform_events(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
    assert all(brute.reject_reason(b) == want for b, want in cases)
    row = cf.conform_events(df).where("seq = 0").first()
    assert row.weekday == "Monday"
    view = msg.flatten_item_views(msg.with_wire(df.where("seq = 0"))).first()
    assert (view.price, view.quantity, view.item_id) == ("33.75", "1", "67890")


def test_only_whole_json_objects_and_real_numbers_pass(spark):
    """Bodies made up for the test: hand-written JSON is refused, unusual but valid values pass."""
    good = '{"event_datetime": "2026-03-02 10:00:%s", "event": "view_item", "user_id": "U", "ecommerce": {"items": [%s]}}'
    bodies = [good % ("00", '{"item_id": 9007199254740993123, "quantity": 10000000.0}'), "\n" + good % ("59", "") + " ",
              (good % ("00", "")).replace('"', "'"),
              good % ("00", "") + " trailing", good % ("00", "") + good % ("00", ""), good % ("00", "") + "," + good % ("00", ""),
              "[" + good % ("00", "") + "]", good % ("60", "")]
    df = spark.createDataFrame(list(enumerate(bodies)), "seq long, data string")
    got = {r.seq: r for r in cf.conform_events(df).collect()}
    assert [got[i].reject_reason for i in range(8)] == [None, None, *["bad_json"] * 5, "bad_datetime"]
    assert '"item_id":9007199254740993123' in got[0].ecommerce_json and '"quantity":10000000' in got[0].ecommerce_json
    assert [r.seq for r in msg.parse_events(df).where("event is not null").collect()] == [0, 1, 7]


def test_numbers_are_written_out(spark):
    """Numbers of a made-up body come out as they were sent; text that looks like one stays."""
    sent = {"page": "/1.5E7", "user_id": 12345678.5, "ecommerce": {
        "items": [{"price": 12345678.5, "item_id": 0.0001, "quantity": 4.9, "item_name": "2E5"}, None],
        "purchase": {"value": 1e17, "tax": 12.0, "items": [{"item_price": -0.00025}]}}}
    (got,) = msg.parse_events(spark.createDataFrame([(1, json.dumps(sent))], "seq long, data string")).collect()
    assert (got.user_id, got.page) == ("12345678.5", "/1.5E7")
    assert json.loads(got.ecommerce_json) == {
        "items": [{"price": "12345678.5", "item_id": "0.0001", "quantity": "4.9", "item_name": "2E5"}, None],
        "purchase": {"value": "100000000000000000.0", "tax": "12.0", "items": [{"item_price": "-0.00025"}]}}
