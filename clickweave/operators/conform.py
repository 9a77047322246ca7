"""Validation of message bodies against the events table, and enrichment.

A body is refused whole, with the first failing reason, in this order:
bad_json, missing_required, bad_datetime, bad_type, unknown_field. Accepted
bodies are cast to the typed events table and gain ``weekday`` computed from
``event_datetime``. No input row makes the job fail: every check is a
NULL-safe expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickweave.functions import parse_event_time, weekday_name
from clickweave.functions.text import NUMBER_PATTERN, json_object_sql
from clickweave.operators.messages import WIRE_COLUMNS, with_wire
from clickweave.schemas import (
    ECOMMERCE_FIELDS, EVENT_FIELDS, PURCHASE_FIELDS, PURCHASE_ITEM_FIELDS, VIEW_ITEM_FIELDS,
    WIRE_ECOMMERCE,
)

TYPED_COLUMNS = ["event_datetime", "event", "user_id", "client_id", "page", "page_previous",
                 "weekday", "ecommerce"]

# The checks are written once, as Spark SQL text, so the same definition
# serves DataFrame jobs (``selectExpr``) and SQL views over a raw table,
# which are re-read and re-validated every time they are queried.

_RAW_ECOMMERCE = "items ARRAY<STRING>, purchase STRING"
_RAW_PURCHASE = "items ARRAY<STRING>"
_WIRE_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])$"


def _q(name: str) -> str:
    return f"`{name}`"


def _is_number(x: str) -> str:
    return f"(trim({x}) RLIKE r'{NUMBER_PATTERN}')"


def _is_whole(x: str) -> str:
    """A number without a fraction, however it is written, that fits a BIGINT."""
    exact = f"try_cast(trim({x}) AS DECIMAL(38, 18))"
    return f"({_is_number(x)} AND {exact} = floor({exact}) AND try_cast({exact} AS BIGINT) IS NOT NULL)"


def _number_value(x: str) -> str:
    return f"CASE WHEN {_is_number(x)} THEN try_cast(trim({x}) AS DOUBLE) END"


def _whole_value(x: str) -> str:
    return f"CASE WHEN {_is_whole(x)} THEN CAST(CAST(trim({x}) AS DECIMAL(38, 18)) AS BIGINT) END"


def _bad_whole(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT coalesce({_is_whole(x)}, false))"


def _bad_number(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT coalesce({_is_number(x)}, false))"


def _extra_keys(keys: str, allowed: list[str]) -> str:
    names = ", ".join(f"'{k}'" for k in allowed)
    return f"coalesce(size(array_except({keys}, array({names}))) > 0, false)"


def _any(arr: str, var: str, pred: str) -> str:
    return f"coalesce(exists({arr}, {var} -> {pred}), false)"


def _event_time(x: str) -> str:
    part = [f"regexp_extract({x}, r'{_WIRE_TIME}', {i})" for i in range(1, 7)]
    args = ", ".join([f"try_cast({p} AS INT)" for p in part[:5]] + [f"try_cast({part[5]} AS DECIMAL(16,6))"])
    return f"CASE WHEN {x} RLIKE r'{_WIRE_TIME}' THEN try_make_timestamp({args}, 'UTC') END"


def _weekday(ts: str) -> str:
    return f"date_format(date_from_unix_date(CAST(floor(unix_micros({ts}) / 86400000000) AS INT)), 'EEEE')"


def _wire(top: str) -> str:
    fields = ", ".join(f"'{c}', {top}['{c}']" for c in WIRE_COLUMNS)
    return (f"CASE WHEN {top} IS NOT NULL THEN named_struct({fields}, "
            f"'ecommerce', from_json({top}['ecommerce'], '{WIRE_ECOMMERCE.json()}')) END")


def _typed_ecommerce(ec: str) -> str:
    def view_item(x: str) -> str:
        out = []
        for f in VIEW_ITEM_FIELDS:
            v = f"{x}.{_q(f)}"
            if f in ("index", "item_id", "quantity"):
                v = _whole_value(v)
            elif f == "price":
                v = _number_value(v)
            out.append(f"'{f}', {v}")
        return f"named_struct({', '.join(out)})"

    def purchase_item(x: str) -> str:
        out = []
        for f in PURCHASE_ITEM_FIELDS:
            v = f"{x}.{_q(f)}"
            if f in ("item_id", "quantity"):
                v = _whole_value(v)
            elif f == "item_price":
                v = _number_value(v)
            out.append(f"'{f}', {v}")
        return f"named_struct({', '.join(out)})"

    p = f"{ec}.purchase"
    purchase = [f"'items', transform({p}.items, y -> {purchase_item('y')})"]
    for f in PURCHASE_FIELDS[1:]:
        v = f"{p}.{_q(f)}"
        purchase.append(f"'{f}', {_number_value(v) if f in ('tax', 'shipping', 'value') else v}")
    return (f"CASE WHEN {ec} IS NOT NULL THEN named_struct("
            f"'items', transform({ec}.items, x -> {view_item('x')}), "
            f"'purchase', CASE WHEN {p} IS NOT NULL THEN named_struct({', '.join(purchase)}) END) END")


def _reason() -> str:
    ec = "wire.ecommerce"
    raw_purchase_items = f"from_json(_raw_parts.purchase, '{_RAW_PURCHASE}').items"
    bad_type = " OR ".join([
        _any(f"{ec}.items", "x", " OR ".join([_bad_whole("x.`index`"), _bad_whole("x.item_id"),
                                             _bad_whole("x.quantity"), _bad_number("x.price")])),
        _any(f"{ec}.purchase.items", "x", " OR ".join([_bad_whole("x.quantity"), _bad_whole("x.item_id"),
                                                      _bad_number("x.item_price")])),
        _bad_number(f"{ec}.purchase.tax"), _bad_number(f"{ec}.purchase.shipping"),
        _bad_number(f"{ec}.purchase.value"),
    ])
    unknown = " OR ".join([
        _extra_keys("_keys", EVENT_FIELDS),
        _extra_keys("json_object_keys(_raw_ec)", ECOMMERCE_FIELDS),
        _extra_keys("json_object_keys(_raw_parts.purchase)", PURCHASE_FIELDS),
        _any("_raw_parts.items", "t", _extra_keys("json_object_keys(t)", VIEW_ITEM_FIELDS)),
        _any(raw_purchase_items, "t", _extra_keys("json_object_keys(t)", PURCHASE_ITEM_FIELDS)),
    ])
    return ("CASE WHEN _keys IS NULL THEN 'bad_json' "
            "WHEN wire.event IS NULL OR wire.user_id IS NULL THEN 'missing_required' "
            "WHEN _ts IS NULL THEN 'bad_datetime' "
            f"WHEN {bad_type} THEN 'bad_type' "
            f"WHEN {unknown} THEN 'unknown_field' END")


def _once(named: dict[str, str]) -> str:
    """One-row ``inline`` so each expression is evaluated once per row: a
    filter on a generated column is never rewritten to recompute it."""
    return "inline(array(named_struct(" + ", ".join(f"'{k}', {v}" for k, v in named.items()) + ")))"


def _steps(keep: list[str], text_col: str, prefix: str) -> list[list[str]]:
    """The select lists that validate ``text_col`` while keeping ``keep``."""
    cols = [_q(c) for c in keep]
    typed = {
        "event_datetime": "_ts",
        "event": "wire.event", "user_id": "wire.user_id", "client_id": "wire.client_id",
        "page": "wire.page", "page_previous": "wire.page_previous",
        "weekday": _weekday("_ts"),
        "ecommerce": _typed_ecommerce("wire.ecommerce"),
    }
    return [
        cols + [_once({"_top": json_object_sql(_q(text_col))})],
        cols + [_once({"_keys": "map_keys(_top)", "wire": _wire("_top"), "_raw_ec": "_top['ecommerce']"})],
        cols + ["_keys", "wire", "_raw_ec",
                _once({"_raw_parts": f"from_json(_raw_ec, '{_RAW_ECOMMERCE}')",
                       "_ts": _event_time("wire.event_datetime")})],
        cols + ["wire", "_ts", f"{_reason()} AS reject_reason"],
        cols + ["reject_reason"] + [f"CASE WHEN reject_reason IS NULL THEN {typed[c]} END AS {_q(prefix + c)}"
                                    for c in TYPED_COLUMNS],
    ]


def with_conformed(df: DataFrame, text_col: str = "data", prefix: str = "") -> DataFrame:
    """Adds ``reject_reason`` and the typed event columns (NULL when refused).

    ``prefix`` names the typed columns (``prefix + 'event'`` ...) so the
    input's own columns can stay beside them. Shared pieces (the top-level
    map, the parsed event, the raw nested objects, the parsed time) are
    computed once, in separate projections, and referenced by name.
    """
    out = df
    for step in _steps(df.columns, text_col, prefix):
        out = out.selectExpr(*step)
    return out


def conformed_sql(source: str, text_col: str = "data") -> str:
    """SQL text of the typed, accepted events of the bodies in ``source`` (a
    table or view name), with ecommerce as JSON text."""
    sql = f"SELECT * FROM {source}"
    for step in _steps([text_col], text_col, ""):
        sql = f"SELECT {', '.join(step)} FROM ({sql})"
    cols = ", ".join(_q(c) for c in TYPED_COLUMNS[:-1])
    return f"SELECT {cols}, to_json(ecommerce) AS ecommerce_json FROM ({sql}) WHERE reject_reason IS NULL"


def conform_events(messages: DataFrame, text_col: str = "data") -> DataFrame:
    """One row per message: seq, reject_reason and the typed event, with
    ecommerce as JSON text."""
    out = with_conformed(messages, text_col, prefix="t_")
    cols = [F.col("seq"), F.col("reject_reason")]
    cols += [F.col("t_" + c).alias(c) for c in TYPED_COLUMNS[:-1]]
    cols.append(F.to_json(F.col("t_ecommerce")).alias("ecommerce_json"))
    return out.select(*cols)


def accepted_events(df: DataFrame, text_col: str = "data", keep: list[str] | None = None) -> DataFrame:
    """The typed events of accepted bodies, with nested ecommerce, plus
    ``keep`` columns of the input."""
    out = with_conformed(df, text_col, prefix="t_").where(F.col("reject_reason").isNull())
    cols = [F.col(c) for c in (keep or [])]
    cols += [F.col("t_" + c).alias(c) for c in TYPED_COLUMNS]
    return out.select(*cols)


def enrich_weekday(messages: DataFrame, text_col: str = "data") -> DataFrame:
    """For each body that is a JSON object: seq, the sent time text, and the
    English day name of that time (any weekday the client sent is ignored)."""
    wired = with_wire(messages, text_col).where(F.col("is_object"))
    sent = F.col("wire.event_datetime")
    return wired.select("seq", sent.alias("event_datetime"),
                        weekday_name(parse_event_time(sent)).alias("weekday"))
