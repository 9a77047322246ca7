"""Reports over the stored events table and the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickweave.functions import cents, cents_to_double, utc_date, weekday_name
from clickweave.operators.spend import stored_purchases

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _valued_purchases(events: DataFrame) -> DataFrame:
    return stored_purchases(events).where(F.col("value").isNotNull())


def purchases_per_minute(events: DataFrame) -> DataFrame:
    """Purchases and their value per minute of event time."""
    return (_valued_purchases(events)
            .groupBy(F.window("event_datetime", "1 minute").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_purchases"),
                 cents_to_double(F.sum(cents(F.col("value")))).alias("summed_value")))


def events_per_type_daily(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and exact event name."""
    return (events.groupBy(utc_date(F.col("event_datetime")).alias("event_date"), "event")
                  .agg(F.count(F.lit(1)).alias("n_events"),
                       F.countDistinct("user_id").alias("n_users")))


def weekday_spend_profile(events: DataFrame) -> DataFrame:
    """Purchases and spend per day of the week, computed from event time."""
    return (_valued_purchases(events)
            .groupBy(weekday_name(F.col("event_datetime")).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n_purchases"),
                 cents_to_double(F.sum(cents(F.col("value")))).alias("summed_value")))


def funnel_counts_per_user(events: DataFrame) -> DataFrame:
    """Per user: product views, cart additions and purchases (exact names)."""
    def n(name: str):
        return F.count(F.when(F.col("event") == name, F.lit(1))).alias
    return events.groupBy("user_id").agg(
        n("view_item")("n_views"), n("add_to_cart")("n_carts"), n("purchase")("n_purchases"))


def cart_adds_per_item(events: DataFrame) -> DataFrame:
    """Cart additions and units per item over every item of every cart event."""
    items = (events.where(F.col("event") == "add_to_cart")
                   .select(F.explode("ecommerce.items").alias("it")))
    return (items.groupBy(F.col("it.item_id").alias("item_id"))
                 .agg(F.count(F.lit(1)).alias("n_adds"),
                      F.coalesce(F.sum("it.quantity"), F.lit(0)).cast("bigint").alias("units")))


def approx_active_users_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC day (HyperLogLog++ sketches, merged
    across partitions, so no user list is ever gathered)."""
    return (events.groupBy(utc_date(F.col("event_datetime")).alias("event_date"))
                  .agg(F.approx_count_distinct("user_id", rsd).alias("n_users_approx")))


def user_daily_activity(events: DataFrame) -> DataFrame:
    """Per user and UTC day: events, purchases and spend."""
    is_purchase = F.col("event") == "purchase"
    value = F.when(is_purchase, F.col("ecommerce.purchase.value"))
    return (events.groupBy("user_id", utc_date(F.col("event_datetime")).alias("event_date"))
                  .agg(F.count(F.lit(1)).alias("n_events"),
                       F.count(F.when(is_purchase, F.lit(1))).alias("n_purchases"),
                       cents_to_double(F.coalesce(F.sum(cents(value)),
                                                  F.lit(0).cast("decimal(38,2)"))).alias("summed_value")))


def purchase_value_histogram(events: DataFrame, width: float = 1000.0) -> DataFrame:
    """Purchases per fixed-width value bucket; negative values give negative buckets."""
    if not width > 0:
        raise ValueError("width must be positive")
    bucket = F.floor(F.col("value") / F.lit(float(width))).cast("bigint")
    return (_valued_purchases(events).groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("bucket_start", (F.col("bucket") * F.lit(float(width))).cast("double"))
            .select("bucket", "bucket_start", "n"))


def purchase_value_quantiles(events: DataFrame, qs: tuple[float, ...] = QUANTILES,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of purchase value; each is a value in the data,
    within about n / accuracy ranks of the exact one."""
    arr = F.percentile_approx("value", F.array(*[F.lit(q) for q in qs]), accuracy)
    return (_valued_purchases(events).agg(arr.alias("vals"))
            .select(F.posexplode("vals").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
                    "value"))


def ingest_rate_per_minute(messages: DataFrame) -> DataFrame:
    """Deliveries and distinct messages per minute of publish time."""
    return (messages.groupBy(F.window("publish_time", "1 minute").start.alias("minute_start"))
                    .agg(F.count(F.lit(1)).alias("n_rows"),
                         F.countDistinct("message_id").alias("n_messages")))


def rejects_by_reason(conformed: DataFrame) -> DataFrame:
    """Rows per refusal reason; NULL counts the accepted rows."""
    return conformed.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("n_rows"))


def item_views_per_item(item_views: DataFrame) -> DataFrame:
    """Views and distinct viewers per item id text (NULL is a group)."""
    return item_views.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_views"),
                                             F.countDistinct("user_id").alias("n_users"))


def weekday_backfill(events: DataFrame) -> DataFrame:
    """The events with weekday recomputed from event time on every row."""
    return events.withColumn("weekday", weekday_name(F.col("event_datetime")))


def conversion_funnel_daily(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct users who viewed a product, added to cart and
    bought, and the share of viewers who bought (NULL with no viewers).

    Users are first reduced to one row per (day, user) with three flags, so
    the day totals are plain sums and no distinct-count expansion is needed.
    """
    def did(name: str):
        return F.max((F.col("event") == name).cast("int"))
    per_user = (events.groupBy(utc_date(F.col("event_datetime")).alias("event_date"), "user_id")
                      .agg(did("view_item").alias("v"), did("add_to_cart").alias("c"),
                           did("purchase").alias("p")))
    def users(flag: str):
        return F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), F.col(flag))), F.lit(0)).cast("bigint")
    return (per_user.groupBy("event_date")
                    .agg(users("v").alias("n_viewers"), users("c").alias("n_carters"), users("p").alias("n_buyers"))
                    .withColumn("view_to_purchase",
                                F.when(F.col("n_viewers") > 0, F.col("n_buyers") / F.col("n_viewers"))))


def top_viewed_items(item_views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed items of each item_category (ties by item_id).

    Views are counted per (category, item) first, so the ranking window only
    sees one row per item, however many views a popular item has.
    """
    from pyspark.sql import Window
    per_item = item_views.groupBy("item_category", "item_id").agg(F.count(F.lit(1)).alias("n_views"))
    rank = F.row_number().over(Window.partitionBy("item_category")
                               .orderBy(F.col("n_views").desc(), F.col("item_id").asc_nulls_last()))
    return (per_item.withColumn("rank", rank).where(F.col("rank") <= k)
                    .select("item_category", F.col("rank").cast("bigint").alias("rank"), "item_id", "n_views"))


def topic_quality_daily(messages: DataFrame) -> DataFrame:
    """Per UTC day of publish time: deliveries, distinct message ids, distinct
    bodies (client resends share a body under a new id) and bodies that are
    not JSON objects."""
    from clickweave.functions import json_object_sql
    return (messages.groupBy(utc_date(F.col("publish_time")).alias("publish_date"))
                    .agg(F.count(F.lit(1)).alias("n_rows"),
                         F.countDistinct("message_id").alias("n_messages"),
                         F.countDistinct(F.sha2(F.col("data"), 256)).alias("n_bodies"),
                         F.count(F.when(F.expr(json_object_sql("data")).isNull(), F.lit(1))).alias("n_not_object")))


def cart_abandonment_daily(events: DataFrame) -> DataFrame:
    """Per UTC day: users who added items to the cart, those of them who did
    not buy that day, and the cart value they left behind (sum of price times
    quantity of their carted items, exact in cents; items without a price or
    quantity add nothing)."""
    zero = F.lit(0).cast("decimal(38,2)")
    item_cents = F.coalesce(F.aggregate(
        F.col("ecommerce.items"), zero,
        lambda acc, it: (acc + F.coalesce(cents(it["price"]) * it["quantity"], zero)).cast("decimal(38,2)"),
    ), zero)
    is_cart = F.col("event") == "add_to_cart"
    per_user = (events.groupBy(utc_date(F.col("event_datetime")).alias("event_date"), "user_id")
                      .agg(F.max(is_cart.cast("int")).alias("carted"),
                           F.max((F.col("event") == "purchase").cast("int")).alias("bought"),
                           F.sum(F.when(is_cart, item_cents)).alias("cart_cents")))
    carted = per_user.where(F.col("carted") == 1)
    left = F.col("bought") == 0
    return (carted.groupBy("event_date")
                  .agg(F.count(F.lit(1)).alias("n_carters"),
                       F.count(F.when(left, F.lit(1))).alias("n_abandoned"),
                       cents_to_double(F.coalesce(F.sum(F.when(left, F.col("cart_cents"))),
                                                  F.lit(0).cast("decimal(38,2)"))).alias("abandoned_value")))


def sales_by_category_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and item category of purchased items: line items, units and
    revenue (item price times quantity, exact in cents; a line without price
    or quantity adds no revenue). Every item of every purchase counts."""
    lines = (events.where(F.col("event") == "purchase")
                   .select(utc_date(F.col("event_datetime")).alias("event_date"),
                           F.explode("ecommerce.purchase.items").alias("it")))
    revenue = cents(F.col("it.item_price")) * F.col("it.quantity")
    return (lines.groupBy("event_date", F.col("it.item_category").alias("item_category"))
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.coalesce(F.sum("it.quantity"), F.lit(0)).cast("bigint").alias("units"),
                      cents_to_double(F.coalesce(F.sum(revenue).cast("decimal(38,2)"),
                                                 F.lit(0).cast("decimal(38,2)"))).alias("revenue")))
