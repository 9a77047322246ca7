"""Items bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def purchase_baskets(events: DataFrame) -> DataFrame:
    """One row per stored purchase: ``items``, its distinct item ids in ascending order.

    Repeated rows are separate baskets, since no column tells them apart from a second, equal order.
    """
    ids = F.array_sort(F.array_distinct(F.array_compact("ecommerce.purchase.items.item_id")))
    return events.where(F.col("event") == "purchase").select(ids.alias("items")).where(F.size("items") > 0)


def related_items(baskets: DataFrame, most: int = 10) -> DataFrame:
    """For each item the ``most`` items that share most baskets with it, ties to the smaller id.

    Returns ``item_id``, ``rank`` (from 1), ``related_item_id``, ``n_together`` and ``share``, the part of
    the item's baskets that hold both. Items only ever bought alone have no row.

    Each pair is written once, the smaller id first, and added up before it is
    shuffled, so a pair found in very many baskets is one row per task. An item with very many
    companions is cut down to its best ones in every task before they meet.
    """
    first = baskets.select("items", F.posexplode("items").alias("at", "a"))
    pairs = (first.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_together")))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("item_id"), F.col("b").alias("related_item_id"), "n_together"),
        F.struct(F.col("b").alias("item_id"), F.col("a").alias("related_item_id"), "n_together"))).alias("p")).select("p.*")
    order = Window.partitionBy("item_id").orderBy(F.desc("n_together"), "related_item_id")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    held = baskets.select(F.explode("items").alias("item_id")).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_baskets"))
    return best.join(held, "item_id").select(
        "item_id", "rank", "related_item_id", "n_together", (F.col("n_together") / F.col("n_baskets")).alias("share"))
