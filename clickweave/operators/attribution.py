"""Sales credited to what the buyer saw before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickweave.functions import cents, cents_to_double

LINE = ["user_id", "item_id", "at"]


def sale_lines(events: DataFrame) -> DataFrame:
    """One row per item of each stored purchase: buyer, item, time, units and exact revenue."""
    item = F.explode("ecommerce.purchase.items").alias("item")
    lines = events.where(F.col("event") == "purchase").select("user_id", F.col("event_datetime").alias("at"), item)
    units = F.coalesce("item.quantity", F.lit(0))
    return lines.select("user_id", F.col("item.item_id").alias("item_id"), "at", units.alias("units"),
                        F.coalesce(cents(F.col("item.item_price")) * units, F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def item_list_views(events: DataFrame) -> DataFrame:
    """One row per item of each stored product view: viewer, item, time and the list that showed it."""
    views = events.where(F.col("event") == "view_item").select(
        "user_id", F.col("event_datetime").alias("at"), F.explode("ecommerce.items").alias("item"))
    return views.select("user_id", F.col("item.item_id").alias("item_id"), "at",
                        F.col("item.item_list_id").alias("item_list_id")).where("item_id is not null")


def credit_last_view(lines: DataFrame, views: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """``lines``, added up per buyer, item and time, with the ``item_list_id`` of the buyer's latest view of the item.

    A view at the time of the purchase counts. Of several views at the latest time the
    smallest list that is not null is taken. Lines without a view, or without
    an item, have a null list. ``n_lines`` says how many lines a row stands for.

    Views and lines are sorted together by time instead of being joined on a
    range. A user may hold a large share of all rows, so time is cut into chunks:
    only the last view of each chunk is carried on to later ones.
    """
    sold = lines.select(*LINE, F.lit(1).alias("n_lines"), "units", "revenue")
    seen = views.select(*LINE, "item_list_id", F.lit(True).alias("seen"))
    both = sold.unionByName(seen, allowMissingColumns=True).groupBy(*LINE).agg(
        F.count("n_lines").alias("n_lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        F.when(F.max("seen"), F.struct(F.min("item_list_id").alias("item_list_id"))).alias("view"))
    both = both.withColumn("chunk", F.floor(F.unix_micros("at") / F.lit(chunk_seconds * 1_000_000)))
    own = ["user_id", "item_id", "chunk"]
    so_far = Window.partitionBy(*own).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("user_id", "item_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*own).agg(F.max_by("view", F.when(F.col("view").isNotNull(), F.col("at"))).alias("last"),
                                      F.sum("n_lines").alias("sold"))
               .withColumn("before", F.last("last", ignorenulls=True).over(earlier))
               .where("sold > 0 and before is not null").select(*own, "before"))
    return (both.withColumn("view", F.last("view", ignorenulls=True).over(so_far)).where("n_lines > 0")
            .join(carried, own, "left")
            .select(*LINE, "n_lines", "units", "revenue", F.coalesce("view", "before")["item_list_id"].alias("item_list_id")))


def revenue_by_item_list(events: DataFrame) -> DataFrame:
    """Lines, units and revenue per credited item list; a null list for sales that no list led to."""
    return credit_last_view(sale_lines(events), item_list_views(events)).groupBy("item_list_id").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"),
        cents_to_double(F.sum("revenue")).alias("revenue"))
