"""What shoppers buy together, what led them to it, who buys next, and which accounts are one shopper."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickweave.operators import accounts, attribution, baskets, buyers
from clickweave.plans import common as c
from clickweave.session import fresh_dir


def related_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten items most often bought together with each item, for the shop's related-products list."""
    return baskets.related_items(baskets.purchase_baskets(c.stored(spark, root)))


def revenue_by_item_list(spark: SparkSession, root: str) -> DataFrame:
    """Sales credited to the item list in which the buyer last saw the item."""
    return attribution.revenue_by_item_list(c.stored(spark, root))


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that share devices, directly or through others: one shopper or one ring behind several user ids."""
    return accounts.linked_accounts(c.stored(spark, root))


def next_week_buyers(spark: SparkSession, root: str, cutoff: date = date(2026, 2, 23), model_path: str | None = None) -> DataFrame:
    """For every shopper seen before the cutoff the chance to buy in the week from then on, and whether they did.

    The model is saved, and can be loaded again to score later weeks.
    """
    events = c.stored(spark, root)
    model = buyers.fit_buyers(events, cutoff)
    if model is not None:
        path = model_path or f"{fresh_dir(spark, 'models')}/next_week_buyers"
        model.write().save(path)
        model = PipelineModel.load(path)
    bought = buyers.buyers(events, cutoff).withColumn("bought", F.lit(True))
    return buyers.score_buyers(events, cutoff, model).join(bought, "user_id", "left").fillna(False, ["bought"])


# Expected-result SQL (DuckDB dialect, tables as views under their names).
RELATED_ITEMS_SQL = """
WITH basket AS (
  SELECT row_number() OVER () AS id, list_distinct([i.item_id FOR i IN ecommerce.purchase.items]) AS items
  FROM stored_events WHERE event = 'purchase'
), held AS (SELECT id, unnest(items) AS item_id FROM basket),
pairs AS (
  SELECT a.item_id, b.item_id AS related_item_id, count(*) AS n_together
  FROM held a JOIN held b ON a.id = b.id AND a.item_id <> b.item_id GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n_together DESC, related_item_id) AS rank FROM pairs
)
SELECT item_id, CAST(rank AS INT) AS rank, related_item_id, n_together,
       n_together / (SELECT count(*) FROM held h WHERE h.item_id = ranked.item_id) AS share
FROM ranked WHERE rank <= 10
"""

REVENUE_BY_ITEM_LIST_SQL = """
WITH sale AS (
  SELECT user_id, event_datetime AS time, unnest(ecommerce.purchase.items) AS item FROM stored_events WHERE event = 'purchase'
), line AS (SELECT row_number() OVER () AS id, user_id, time, item FROM sale),
view_ AS (
  SELECT user_id, event_datetime AS time, unnest(ecommerce.items) AS item FROM stored_events WHERE event = 'view_item'
), seen AS (SELECT user_id, time, item.item_id AS item_id, min(item.item_list_id) AS list FROM view_ GROUP BY ALL),
credited AS (
  SELECT line.id, arg_max([seen.list], seen.time)[1] AS item_list_id
  FROM line JOIN seen ON line.user_id = seen.user_id AND line.item.item_id = seen.item_id AND seen.time <= line.time GROUP BY 1
)
SELECT item_list_id, count(*) AS n_lines, CAST(sum(coalesce(item.quantity, 0)) AS BIGINT) AS units,
       CAST(sum(coalesce(round(CAST(CAST(item.item_price AS VARCHAR) AS DECIMAL(38,10)), 2) * item.quantity, 0)) AS DOUBLE) AS revenue
FROM line LEFT JOIN credited USING (id) GROUP BY 1
"""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE used AS (SELECT DISTINCT user_id, client_id FROM stored_events),
edge AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b USING (client_id)),
reach AS (
  SELECT user_id AS a, user_id AS b FROM used UNION SELECT reach.a, edge.b FROM reach JOIN edge ON reach.b = edge.a
), grouped AS (SELECT a AS user_id, min(b) AS group_id FROM reach GROUP BY 1)
SELECT user_id, group_id, n_users, n_clients FROM grouped JOIN (
  SELECT group_id, count(DISTINCT user_id) AS n_users, count(DISTINCT client_id) AS n_clients
  FROM grouped JOIN used USING (user_id) GROUP BY 1) USING (group_id)
"""
