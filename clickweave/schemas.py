"""Schemas of the message topic, the push envelope, the wire form of an event,
the typed events table and the output tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Topic as a pull subscription sees it: one row per delivery.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

# The same, with the number of the micro-batch that brings each row.
BATCHED_SCHEMA = T.StructType([MESSAGE_SCHEMA["seq"], T.StructField("batch", T.LongType()), *MESSAGE_SCHEMA.fields[1:]])

# Records as a partitioned broker hands them over.
BROKER_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# Requests received by the push endpoint.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("delivery_attempt", T.LongType()),
    T.StructField("body", T.StringType()),
])

# Field names of the events table, in table order.
VIEW_ITEM_FIELDS = [
    "index", "item_id", "item_name", "item_list_name", "item_list_id", "price",
    "item_variant", "quantity", "item_brand", "item_category", "item_category_2",
    "item_category_3", "item_category_4",
]
PURCHASE_ITEM_FIELDS = [
    "item_coupon", "quantity", "item_variant", "item_category", "item_name",
    "item_id", "item_brand", "item_price",
]
PURCHASE_FIELDS = [
    "items", "coupon", "tax", "shipping", "value", "affiliation", "currency",
    "transaction_id",
]
ECOMMERCE_FIELDS = ["items", "purchase"]
EVENT_FIELDS = [
    "event_datetime", "event", "user_id", "client_id", "page", "page_previous",
    "weekday", "ecommerce",
]

# Leaf types of the events table; anything not listed is a string.
WHOLE_NUMBER_LEAVES = {"index", "item_id", "quantity"}
DECIMAL_NUMBER_LEAVES = {"price", "item_price", "tax", "shipping", "value"}


def _leaf(name: str, typed: bool) -> T.StructField:
    if not typed:
        return T.StructField(name, T.StringType())
    if name in WHOLE_NUMBER_LEAVES:
        return T.StructField(name, T.LongType())
    if name in DECIMAL_NUMBER_LEAVES:
        return T.StructField(name, T.DoubleType())
    return T.StructField(name, T.StringType())


def _ecommerce(typed: bool) -> T.StructType:
    view_item = T.StructType([_leaf(f, typed) for f in VIEW_ITEM_FIELDS])
    purchase_item = T.StructType([_leaf(f, typed) for f in PURCHASE_ITEM_FIELDS])
    purchase = T.StructType(
        [T.StructField("items", T.ArrayType(purchase_item))]
        + [_leaf(f, typed) for f in PURCHASE_FIELDS[1:]]
    )
    return T.StructType([
        T.StructField("items", T.ArrayType(view_item)),
        T.StructField("purchase", purchase),
    ])


def _event(typed: bool) -> T.StructType:
    head = [
        T.StructField("event_datetime", T.TimestampType() if typed else T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("page_previous", T.StringType()),
        T.StructField("weekday", T.StringType()),
    ]
    return T.StructType(head + [T.StructField("ecommerce", _ecommerce(typed))])


# The event as sent: every leaf is text, so nothing is lost before validation.
WIRE_SCHEMA = _event(typed=False)
WIRE_ECOMMERCE = _ecommerce(typed=False)

# The events table: typed leaves, nested ecommerce, weekday computed.
EVENT_SCHEMA = _event(typed=True)
ECOMMERCE_SCHEMA = _ecommerce(typed=True)

# Flat product views: six event fields and twelve fields of the first item.
ITEM_VIEW_ITEM_FIELDS = [
    "item_name", "item_id", "price", "item_brand", "item_category", "item_category_2",
    "item_category_3", "item_category_4", "item_variant", "item_list_name",
    "item_list_id", "quantity",
]
ITEM_VIEW_SCHEMA = T.StructType(
    [T.StructField("event_datetime", T.TimestampNTZType())]
    + [T.StructField(f, T.StringType()) for f in
       ["event", "user_id", "client_id", "page", "page_previous"] + ITEM_VIEW_ITEM_FIELDS]
)

# Scored purchases, as the anomaly tables hold them.
SCORED_SCHEMA = T.StructType([
    T.StructField("tax", T.DoubleType()),
    T.StructField("shipping", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("anomaly", T.BooleanType()),
])

# Rejected deliveries of the push endpoint.
REJECT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("delivery_attempt", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])

# Refusal reasons, in the order they are checked.
REJECT_REASONS = [
    "bad_envelope", "bad_encoding", "bad_json", "missing_required", "bad_datetime",
    "bad_type", "unknown_field",
]
