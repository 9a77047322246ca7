"""Property tests: generated bodies (made up for the test, valid and broken)
are validated by the Spark expressions exactly as the plain-Python rules say,
and serialised events always round-trip."""

import json
import random

from hypothesis import given, settings, strategies as st

import brute
from clickweave.operators import conform as cf
from clickweave.operators import messages as msg

TEXT = st.one_of(st.none(), st.text(max_size=6), st.sampled_from(["", " x ", "Ünï", "4.90", "abc"]))
NUM = st.one_of(st.none(), st.integers(-10**6, 10**6), st.floats(-1e6, 1e6, allow_nan=False),
                st.sampled_from(["12", "1.5", "abc", "", " 7 ", "2.0", "1e3", True]))
TIME = st.one_of(st.none(), st.sampled_from([
    "2026-03-02 00:09:10", "2026-3-4 7:5:9", "2026-02-30 10:00:00", "2026-03-02T00:09:10",
    "2026-03-02 00:09:10.5", "26-03-02 00:09:10", "2026-03-02 24:00:00", "2026-12-31 23:59:59"]))


def _item(purchase: bool):
    keys = (["item_coupon", "quantity", "item_variant", "item_category", "item_name", "item_id",
             "item_brand", "item_price"] if purchase else
            ["index", "item_id", "item_name", "price", "quantity", "item_brand", "item_variant"])
    return st.fixed_dictionaries({}, optional={
        k: (NUM if k in ("index", "item_id", "quantity", "price", "item_price") else TEXT) for k in keys
    } | {"colour": TEXT})


EVENT = st.fixed_dictionaries({}, optional={
    "event_datetime": TIME,
    "event": st.one_of(st.none(), st.sampled_from(["view_item", "purchase", "add_to_cart", "Purchase ", "x"])),
    "user_id": st.one_of(st.none(), st.sampled_from(["UID1", "UID2"])),
    "client_id": TEXT, "page": TEXT, "weekday": TEXT,
    "ecommerce": st.one_of(st.none(), st.fixed_dictionaries({}, optional={
        "items": st.lists(_item(False), max_size=3),
        "purchase": st.fixed_dictionaries({}, optional={
            "value": NUM, "tax": NUM, "shipping": NUM, "currency": TEXT,
            "items": st.lists(_item(True), max_size=2), "extra": TEXT}),
    })),
    "unexpected": TEXT,
})


def _render(event, how):
    text = json.dumps(event, ensure_ascii=how % 2 == 0)
    if how == 3:
        text = "  \n" + json.dumps(event, indent=2) + "\r\n"
    if how == 4:
        text = text[: max(1, len(text) // 2)]
    if how == 5:
        text = json.dumps([event])
    return text


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(EVENT, st.integers(0, 5)), min_size=1, max_size=40))
def test_validation_matches_rules(spark, events):
    bodies = [_render(e, how) for e, how in events]
    df = spark.createDataFrame(list(enumerate(bodies)), "seq bigint, data string")
    got = {r.seq: r.reject_reason for r in cf.conform_events(df).select("seq", "reject_reason").collect()}
    assert got == {i: brute.reject_reason(b) for i, b in enumerate(bodies)}
    parsed = {r.seq: r for r in msg.parse_events(df).collect()}
    for i, b in enumerate(bodies):
        obj = brute.load_object(b) or {}
        for f in ("event", "user_id", "event_datetime"):
            assert parsed[i][f] == brute.leaf_text(obj.get(f))


def test_round_trip_of_generated_rows(spark):
    from clickweave.operators.serialize import events_to_messages
    from clickweave.schemas import EVENT_SCHEMA
    import datetime as dt
    rng = random.Random(7)
    rows = []
    for i in range(200):
        items = [(rng.randint(0, 3), rng.randint(1, 10**9), rng.choice(["Pen", " Ünï ", None]), None, None,
                  rng.choice([4.9, 35.43, 1000000.1, None]), None, rng.randint(1, 5), None, None, None, None, None)
                 for _ in range(rng.randint(0, 2))]
        purchase = (None, rng.choice(["", "C1", None]), 4.9, 5.99, rng.choice([35.43, -3.0, None]), None,
                    rng.choice(["EUR", None]), "T1")
        ecom = rng.choice([None, (items, None), (None, purchase)])
        rows.append((dt.datetime(2026, 3, 2, 10, 0, 0) + dt.timedelta(seconds=rng.randint(0, 10**7)),
                     rng.choice(["view_item", "purchase", "x y"]), f"UID{i % 7}", None, "/p", None, None, ecom))
    stored = spark.createDataFrame(rows, EVENT_SCHEMA)
    from pyspark.sql import functions as F
    bodies = events_to_messages(stored).withColumn("seq", F.monotonically_increasing_id())
    back = cf.accepted_events(bodies)
    cols = ["event_datetime", "event", "user_id", "client_id", "page", "page_previous"]
    a = stored.select(*cols, F.to_json("ecommerce").alias("e"))
    b = back.select(*cols, F.to_json("ecommerce").alias("e"))
    assert back.count() == stored.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
