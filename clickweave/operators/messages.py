"""Message bodies: parsing into the wire form, event filters, first
deliveries, flat product views and purchase values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from clickweave.functions import (
    json_object_sql, number_value, parse_event_time_ntz, plain_number,
    plain_numbers,
)
from clickweave.functions.plan import select_once
from clickweave.schemas import ITEM_VIEW_ITEM_FIELDS, WIRE_ECOMMERCE

WIRE_COLUMNS = ["event_datetime", "event", "user_id", "client_id", "page", "page_previous",
                "weekday"]


def wire_from_top(top: Column) -> Column:
    """The wire struct (every leaf text) built from the top-level map."""
    fields = [plain_number(top[c]).alias(c) for c in WIRE_COLUMNS]
    shop = plain_numbers(F.from_json(top["ecommerce"], WIRE_ECOMMERCE), WIRE_ECOMMERCE, top["ecommerce"])
    fields.append(shop.alias("ecommerce"))
    return F.when(top.isNotNull(), F.struct(*fields))


def with_wire(df: DataFrame, text_col: str = "data") -> DataFrame:
    """Adds ``is_object`` (the trimmed body is a JSON object) and ``wire``, the
    body parsed with every leaf as text (NULL unless it is an object)."""
    top = select_once(df, df.columns, {"_top": F.expr(json_object_sql(f"`{text_col}`"))})
    return select_once(top, df.columns, {
        "is_object": F.col("_top").isNotNull(),
        "wire": wire_from_top(F.col("_top")),
    })


def wire_columns(keep: list[str] | None = None) -> list[Column]:
    """The flat wire columns, plus ecommerce as JSON text."""
    cols = [F.col(c) for c in (keep or [])]
    cols += [F.col(f"wire.{c}").alias(c) for c in WIRE_COLUMNS]
    cols.append(F.to_json(F.col("wire.ecommerce")).alias("ecommerce_json"))
    return cols


def parse_events(messages: DataFrame, text_col: str = "data") -> DataFrame:
    """One row per message: seq and the event in its wire form (all text)."""
    return with_wire(messages, text_col).select(*wire_columns(["seq"]))


def events_named(parsed: DataFrame, name: str) -> DataFrame:
    """Rows whose event is exactly ``name`` (case, spaces and all)."""
    return parsed.where(F.col("event") == F.lit(name))


def filter_item_views(parsed: DataFrame) -> DataFrame:
    """Parsed events whose name is exactly 'view_item'."""
    return events_named(parsed, "view_item")


def filter_add_to_cart(parsed: DataFrame) -> DataFrame:
    """Parsed events whose name is exactly 'add_to_cart'."""
    return events_named(parsed, "add_to_cart")


def filter_purchases(parsed: DataFrame) -> DataFrame:
    """Parsed events whose name is exactly 'purchase'."""
    return events_named(parsed, "purchase")


def first_by_message(df: DataFrame) -> DataFrame:
    """Batch: keeps, for each message_id, the row with the smallest seq.

    Copies of a message carry the same body, so anything derived from the
    body alone can be reduced to its rows of interest and projected first,
    and deduplicated afterwards: the shuffle then moves a few typed columns
    instead of whole raw bodies.
    """
    cols = [c for c in df.columns if c != "message_id"]
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("seq"))
    return (df.groupBy("message_id").agg(first.alias("_first"))
              .select("message_id", "_first.*").select(*df.columns))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Batch: drops broker redeliveries, keeping for each message_id the row
    with the smallest seq. A message has only a few copies, so the grouping
    has no hot key; partial aggregation keeps the shuffle small."""
    cols = [c for c in messages.columns if c not in ("message_id",)]
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("seq"))
    return (messages.groupBy("message_id").agg(first.alias("_first"))
                    .select("message_id", "_first.*").select(*messages.columns))


def _has_items(items: Column) -> Column:
    return F.coalesce(F.size(items), F.lit(0)) > 0


def flatten_item_views(wired: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Product views (event exactly 'view_item' with a non-empty item list) as
    one flat row: six event fields and twelve fields of the first item only.

    Expects the output of :func:`with_wire`. Item fields stay text as sent.
    """
    views = wired.where(F.col("is_object") & (F.col("wire.event") == "view_item")
                        & _has_items(F.col("wire.ecommerce.items")))
    first = F.get(F.col("wire.ecommerce.items"), 0)
    cols = [F.col(c) for c in (keep or [])]
    cols.append(parse_event_time_ntz(F.col("wire.event_datetime")).alias("event_datetime"))
    cols += [F.col(f"wire.{c}").alias(c) for c in
             ["event", "user_id", "client_id", "page", "page_previous"]]
    cols += [first.getField(f).alias(f) for f in ITEM_VIEW_ITEM_FIELDS]
    return views.select(*cols)


def item_views_without_items(wired: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Product views whose item list is absent, null or empty: seq, data and
    the reason 'no_items'."""
    return (wired.where(F.col("is_object") & (F.col("wire.event") == "view_item")
                        & ~_has_items(F.col("wire.ecommerce.items")))
                 .select("seq", "data", F.lit("no_items").alias("reject_reason"), *(keep or [])))


def purchase_values(wired: DataFrame) -> DataFrame:
    """Purchase messages keyed by user: seq, user_id and the value, read from a
    JSON number or numeric text (NULL otherwise). Currency is ignored."""
    return (wired.where(F.col("is_object") & (F.col("wire.event") == "purchase"))
                 .select("seq", F.col("wire.user_id").alias("user_id"),
                         number_value(F.col("wire.ecommerce.purchase.value")).alias("value")))
