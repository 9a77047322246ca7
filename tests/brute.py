"""Plain-Python statements of the validation rules, used by the tests as an
independent check of the Spark expressions on small inputs."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re
from decimal import Decimal

WS = " \t\r\n"
TIME_RE = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$", re.ASCII)
NUM_RE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", re.ASCII)

TOP = {"event_datetime", "event", "user_id", "client_id", "page", "page_previous", "weekday",
       "ecommerce"}
ECOM = {"items", "purchase"}
PURCHASE = {"items", "coupon", "tax", "shipping", "value", "affiliation", "currency",
            "transaction_id"}
VIEW_ITEM = {"index", "item_id", "item_name", "item_list_name", "item_list_id", "price",
             "item_variant", "quantity", "item_brand", "item_category", "item_category_2",
             "item_category_3", "item_category_4"}
PURCHASE_ITEM = {"item_coupon", "quantity", "item_variant", "item_category", "item_name",
                 "item_id", "item_brand", "item_price"}


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = TIME_RE.match(text)
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()], tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _num_text(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    if isinstance(v, str):
        return v.strip() if NUM_RE.match(v.strip()) else None
    return None


def is_number(v):
    return v is None or _num_text(v) is not None


def is_whole(v):
    """A number without a fraction that fits 64 bits, however it is written."""
    if v is None:
        return True
    t = _num_text(v)
    return t is not None and Decimal(t) % 1 == 0 and -2**63 <= Decimal(t) < 2**63


def load_object(data):
    text = data.strip(WS) if data is not None else None
    if not text:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def reject_reason(data):
    obj = load_object(data)
    if obj is None:
        return "bad_json"
    if obj.get("event") is None or obj.get("user_id") is None:
        return "missing_required"
    if parse_time(obj.get("event_datetime")) is None:
        return "bad_datetime"
    ec = obj.get("ecommerce") or {}
    items = (ec.get("items") or []) if isinstance(ec, dict) else []
    purchase = (ec.get("purchase") or {}) if isinstance(ec, dict) else {}
    p_items = purchase.get("items") or [] if isinstance(purchase, dict) else []
    for it in items:
        if isinstance(it, dict) and not (is_whole(it.get("index")) and is_whole(it.get("item_id"))
                                         and is_whole(it.get("quantity"))
                                         and is_number(it.get("price"))):
            return "bad_type"
    for it in p_items:
        if isinstance(it, dict) and not (is_whole(it.get("quantity")) and is_whole(it.get("item_id"))
                                         and is_number(it.get("item_price"))):
            return "bad_type"
    if isinstance(purchase, dict) and not all(is_number(purchase.get(k)) for k in ("tax", "shipping", "value")):
        return "bad_type"
    if set(obj) - TOP:
        return "unknown_field"
    if isinstance(ec, dict):
        if set(ec) - ECOM:
            return "unknown_field"
        if any(isinstance(it, dict) and set(it) - VIEW_ITEM for it in items):
            return "unknown_field"
        if isinstance(purchase, dict) and set(purchase) - PURCHASE:
            return "unknown_field"
        if any(isinstance(it, dict) and set(it) - PURCHASE_ITEM for it in p_items):
            return "unknown_field"
    return None


def decode_body(body):
    """(message_id, text, reason) of one push body."""
    try:
        env = json.loads(body) if body else None
    except ValueError:
        env = None
    msg = env.get("message") if isinstance(env, dict) else None
    mid = None
    if isinstance(msg, dict):
        mid = msg.get("messageId", msg.get("message_id"))
        if mid is None:
            mid = msg.get("message_id")
    data = msg.get("data") if isinstance(msg, dict) else None
    if not isinstance(data, str):
        return mid, None, "bad_envelope"
    clean = re.sub(r"[^A-Za-z0-9+/=]", "", data)
    try:
        raw = base64.b64decode(clean, validate=True) if re.fullmatch(
            r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", clean) else None
    except binascii.Error:
        raw = None
    if raw is None:
        return mid, None, "bad_encoding"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return mid, None, "bad_encoding"
    return mid, text.strip(WS), None


def weekday(text):
    t = parse_time(text)
    return t.strftime("%A") if t else None


def leaf_text(v):
    """Text of a JSON leaf as the wire form keeps it."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, (int, str)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def first_deliveries(rows):
    """rows of (seq, message_id, ...) -> rows of the smallest seq per message id."""
    best = {}
    for r in rows:
        if r[1] not in best or r[0] < best[r[1]][0]:
            best[r[1]] = r
    return sorted(best.values())


def cents(v):
    from decimal import ROUND_HALF_UP
    return int(Decimal(repr(float(v))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) * 100)


def purchase_of(data):
    """(user_id, value) of a valid purchase body, else None."""
    obj = load_object(data)
    if obj is None or obj.get("event") != "purchase" or not isinstance(obj.get("user_id"), str):
        return None
    ec = obj.get("ecommerce")
    p = ec.get("purchase") if isinstance(ec, dict) else None
    v = p.get("value") if isinstance(p, dict) else None
    t = _num_text(v) if v is not None else None
    if t is None:
        return None
    return obj["user_id"], float(t)
