"""Hand-written JSON: the settled text and the reasons for refusal, against Python's JSON reader."""

import json

import pytest

import brute
from clickweave.operators.conform import conform_events
from clickweave.plans import ingest
from clickweave.sources.tables import read_table

# Made-up bodies with every fault of hand-written JSON.
BODIES = [
    None, "", " \n", "{}", ' {"a": 1}\r\n', '{"a":1,"a":{"b":1,"b":[2,{"c":3,"c":null}]}}', "{} {}", '{"a":1} x', '{"a":1}}', "{'a':1}",
    "{a:1}", '{"a":1,}', '{"a":1} // c', '/* c */ {"a":1}', "[1]", '"text"', "null", '{"a":NaN}', '{"a":1,"a":Infinity}', '{"a":01}',
    '{"a":12345678.5,"a":0.0001}', '{"a":"é\\u00e9\\n","a":"\\"}{"}', '{"a":"\t"}', '{"a":1}] {"b":2}', '{"a":1,"a":2} {}', "﻿{}",
]


def _read(text):
    def refuse(constant):
        raise ValueError(constant)
    try:
        found = json.loads((text or "").strip(brute.WS), parse_constant=refuse)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def _is_list_of_objects(value):
    return value is None or isinstance(value, list) and all(isinstance(x, dict) for x in value)


def _reason(data):
    event = _read(data)
    if event is None:
        return "bad_json"
    shop = event.get("ecommerce")
    bought = shop.get("purchase") if isinstance(shop, dict) else None
    right = ((shop is None or isinstance(shop, dict)) and (bought is None or isinstance(bought, dict))
             and all(_is_list_of_objects(x.get("items")) for x in (shop, bought) if isinstance(x, dict)))
    first = brute.reject_reason(json.dumps(event if right else event | {"ecommerce": None}))
    return first if right or first in ("missing_required", "bad_datetime") else "bad_type"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_reasons_match_plain_rules(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = read_table(spark, root, "batched_messages")
    got = {r.seq: r for r in ingest.conform_events_strict_json(spark, root).collect()}
    data = {r.seq: r.data for r in rows.collect()}
    assert {s: r.reject_reason for s, r in got.items()} == {s: _reason(d) for s, d in data.items()}
    for seq, r in got.items():
        if r.reject_reason is None:
            assert (r.event, r.user_id, r.page) == tuple(brute.leaf_text(_read(data[seq]).get(c)) for c in ("event", "user_id", "page"))
