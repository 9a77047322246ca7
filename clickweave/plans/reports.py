"""Dashboard and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import conform as cf
from clickweave.operators import messages as msg
from clickweave.operators import reports as rp
from clickweave.operators import spend as sp
from clickweave.operators.profile import field_profile
from clickweave.plans import common as c
from clickweave.session import fresh_dir
from clickweave.streaming import jobs
from clickweave.streaming.common import await_all, latest_versions, read_versions


def purchase_features(spark: SparkSession, root: str) -> DataFrame:
    """tax, shipping and value of every stored purchase, the model inputs."""
    return sp.purchase_features(c.stored(spark, root))


def purchases_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and their value per minute of event time, for a sales dashboard."""
    return rp.purchases_per_minute(c.stored(spark, root))


def purchases_per_minute_stream(spark: SparkSession, root: str) -> DataFrame:
    """Runs the per-minute sales stream over the topic and returns its final counts."""
    out = fresh_dir(spark, "purchases_per_minute")
    await_all([jobs.purchases_per_minute_query(c.message_stream(spark, root), f"{out}/table",
                                               f"{out}/_checkpoint")])
    return latest_versions(read_versions(spark, f"{out}/table"), ["window_start"])


def ingest_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and distinct messages per minute of publish time."""
    return rp.ingest_rate_per_minute(c.messages(spark, root))


def purchase_value_histogram(spark: SparkSession, root: str, width: float = 1000.0) -> DataFrame:
    """Stored purchases per fixed-width value bucket, to choose the number of clusters."""
    return rp.purchase_value_histogram(c.stored(spark, root), width)


def purchase_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of purchase value, where normal orders end and anomalies start."""
    return rp.purchase_value_quantiles(c.stored(spark, root))


def events_per_type_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct users per UTC day and exact event name."""
    return rp.events_per_type_daily(c.stored(spark, root))


def weekday_spend_profile(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and spend per day of the week, computed from event time."""
    return rp.weekday_spend_profile(c.stored(spark, root))


def funnel_counts_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user, product views, cart additions and purchases."""
    return rp.funnel_counts_per_user(c.stored(spark, root))


def item_views_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Item popularity over the product views the item-views job writes
    (redeliveries skipped), computed here in batch from the same operators."""
    views = msg.flatten_item_views(msg.with_wire(c.messages(spark, root)), keep=["seq", "message_id"])
    return rp.item_views_per_item(msg.first_by_message(views.select("seq", "message_id", "item_id", "user_id")))


def cart_adds_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Cart additions and units per item over every item of the stored cart events."""
    return rp.cart_adds_per_item(c.stored(spark, root))


def approx_active_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per UTC day, from mergeable sketches."""
    return rp.approx_active_users_per_day(c.stored(spark, root))


def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """How many messages each refusal reason takes, with NULL for accepted ones."""
    return rp.rejects_by_reason(cf.conform_events(c.messages(spark, root)))


def raw_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field that the raw messages hold, with its types and how often it occurs."""
    return field_profile(c.messages(spark, root))


def user_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user and UTC day: events, purchases and spend."""
    return rp.user_daily_activity(c.stored(spark, root))


def weekday_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rewrites the events table with weekday filled on every row, then reads it."""
    path = fresh_dir(spark, "events_weekday") + "/table"
    rp.weekday_backfill(c.stored(spark, root)).write.mode("errorifexists").parquet(path)
    return c.events_with_json(spark.read.parquet(path))


# Expected-result SQL (DuckDB dialect, tables as views under their names), used by
# the tests as an independent statement of what the reports return.
_CENTS = "ROUND(CAST(CAST({v} AS VARCHAR) AS DECIMAL(38,10)), 2)"
_UTC_DATE = "CAST(timezone('UTC', event_datetime) AS DATE)"

PURCHASE_FEATURES_SQL = """
SELECT ecommerce.purchase.tax AS tax, ecommerce.purchase.shipping AS shipping,
       ecommerce.purchase.value AS value
FROM stored_events WHERE event = 'purchase'
"""

PURCHASES_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', event_datetime) AS window_start, COUNT(*) AS n_purchases,
       CAST(SUM({_CENTS.format(v='ecommerce.purchase.value')}) AS DOUBLE) AS summed_value
FROM stored_events
WHERE event = 'purchase' AND ecommerce.purchase.value IS NOT NULL
GROUP BY 1
"""

INGEST_RATE_PER_MINUTE_SQL = """
SELECT date_trunc('minute', publish_time) AS minute_start, COUNT(*) AS n_rows,
       COUNT(DISTINCT message_id) AS n_messages
FROM event_messages GROUP BY 1
"""

PURCHASE_VALUE_HISTOGRAM_SQL = """
SELECT CAST(FLOOR(ecommerce.purchase.value / 1000.0) AS BIGINT) AS bucket,
       CAST(FLOOR(ecommerce.purchase.value / 1000.0) AS BIGINT) * 1000.0 AS bucket_start,
       COUNT(*) AS n
FROM stored_events
WHERE event = 'purchase' AND ecommerce.purchase.value IS NOT NULL
GROUP BY 1, 2
"""

EVENTS_PER_TYPE_DAILY_SQL = f"""
SELECT {_UTC_DATE} AS event_date, event, COUNT(*) AS n_events, COUNT(DISTINCT user_id) AS n_users
FROM stored_events GROUP BY 1, 2
"""

WEEKDAY_SPEND_PROFILE_SQL = f"""
SELECT dayname(timezone('UTC', event_datetime)) AS weekday, COUNT(*) AS n_purchases,
       CAST(SUM({_CENTS.format(v='ecommerce.purchase.value')}) AS DOUBLE) AS summed_value
FROM stored_events
WHERE event = 'purchase' AND ecommerce.purchase.value IS NOT NULL
GROUP BY 1
"""

FUNNEL_COUNTS_PER_USER_SQL = """
SELECT user_id,
       COUNT(*) FILTER (WHERE event = 'view_item') AS n_views,
       COUNT(*) FILTER (WHERE event = 'add_to_cart') AS n_carts,
       COUNT(*) FILTER (WHERE event = 'purchase') AS n_purchases
FROM stored_events GROUP BY user_id
"""

CART_ADDS_PER_ITEM_SQL = """
SELECT it.item_id AS item_id, COUNT(*) AS n_adds, CAST(COALESCE(SUM(it.quantity), 0) AS BIGINT) AS units
FROM (SELECT UNNEST(ecommerce.items) AS it FROM stored_events WHERE event = 'add_to_cart')
GROUP BY 1
"""

USER_DAILY_ACTIVITY_SQL = f"""
SELECT user_id, {_UTC_DATE} AS event_date, COUNT(*) AS n_events,
       COUNT(*) FILTER (WHERE event = 'purchase') AS n_purchases,
       CAST(COALESCE(SUM(CASE WHEN event = 'purchase'
                              THEN {_CENTS.format(v='ecommerce.purchase.value')} END), 0) AS DOUBLE)
         AS summed_value
FROM stored_events GROUP BY 1, 2
"""


def conversion_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: viewers, cart users and buyers, and the share of viewers who bought."""
    return rp.conversion_funnel_daily(c.stored(spark, root))


def top_viewed_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most viewed items per category over the first deliveries of the topic."""
    views = msg.flatten_item_views(msg.with_wire(c.messages(spark, root)), keep=["seq", "message_id"])
    views = views.select("seq", "message_id", "item_category", "item_id")
    return rp.top_viewed_items(msg.first_by_message(views), k)


def topic_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC publish day: deliveries, distinct ids, distinct bodies and non-object bodies."""
    return rp.topic_quality_daily(c.messages(spark, root))


CONVERSION_FUNNEL_DAILY_SQL = f"""
SELECT {_UTC_DATE} AS event_date,
       COUNT(DISTINCT user_id) FILTER (WHERE event = 'view_item') AS n_viewers,
       COUNT(DISTINCT user_id) FILTER (WHERE event = 'add_to_cart') AS n_carters,
       COUNT(DISTINCT user_id) FILTER (WHERE event = 'purchase') AS n_buyers,
       CASE WHEN COUNT(DISTINCT user_id) FILTER (WHERE event = 'view_item') > 0
            THEN COUNT(DISTINCT user_id) FILTER (WHERE event = 'purchase')
                 / COUNT(DISTINCT user_id) FILTER (WHERE event = 'view_item') END AS view_to_purchase
FROM stored_events GROUP BY 1
"""

TOPIC_QUALITY_DAILY_SQL = """
SELECT CAST(timezone('UTC', publish_time) AS DATE) AS publish_date, COUNT(*) AS n_rows,
       COUNT(DISTINCT message_id) AS n_messages, COUNT(DISTINCT data) AS n_bodies,
       COUNT(*) FILTER (WHERE json_type(CASE WHEN json_valid(body) THEN body END) IS DISTINCT FROM 'OBJECT')
         AS n_not_object
FROM (SELECT *, trim(data, ' ' || chr(9) || chr(13) || chr(10)) AS body FROM event_messages)
GROUP BY 1
"""


def sessions_per_user_daily(spark: SparkSession, root: str) -> DataFrame:
    """Sessions (30 minutes idle ends one) per user and day over the stored events."""
    from clickweave.operators.sessions import sessions_per_user_daily as sessions
    return sessions(c.stored(spark, root))


def cart_abandonment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: users who carted, those who did not buy, and the value left in carts."""
    return rp.cart_abandonment_daily(c.stored(spark, root))


CART_ABANDONMENT_DAILY_SQL = f"""
WITH carts AS (
  SELECT {_UTC_DATE} AS event_date, user_id,
         MAX(CASE WHEN event = 'add_to_cart' THEN 1 ELSE 0 END) AS carted,
         MAX(CASE WHEN event = 'purchase' THEN 1 ELSE 0 END) AS bought
  FROM stored_events GROUP BY 1, 2
), cart_value AS (
  SELECT {_UTC_DATE} AS event_date, user_id,
         SUM(COALESCE({_CENTS.format(v='it.price')} * it.quantity, 0)) AS cart_cents
  FROM (SELECT event_datetime, user_id, UNNEST(ecommerce.items) AS it
        FROM stored_events WHERE event = 'add_to_cart')
  GROUP BY 1, 2
)
SELECT c.event_date, COUNT(*) AS n_carters,
       COUNT(*) FILTER (WHERE c.bought = 0) AS n_abandoned,
       CAST(COALESCE(SUM(CASE WHEN c.bought = 0 THEN v.cart_cents END), 0) AS DOUBLE) AS abandoned_value
FROM carts c LEFT JOIN cart_value v ON c.event_date = v.event_date AND c.user_id = v.user_id
WHERE c.carted = 1
GROUP BY 1
"""


def sales_by_category_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and item category: purchased lines, units and revenue."""
    return rp.sales_by_category_daily(c.stored(spark, root))


SALES_BY_CATEGORY_DAILY_SQL = f"""
SELECT {_UTC_DATE} AS event_date, it.item_category AS item_category, COUNT(*) AS n_lines,
       CAST(COALESCE(SUM(it.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM({_CENTS.format(v='it.item_price')} * it.quantity), 0) AS DOUBLE) AS revenue
FROM (SELECT event_datetime, UNNEST(ecommerce.purchase.items) AS it
      FROM stored_events WHERE event = 'purchase')
GROUP BY 1, 2
"""
