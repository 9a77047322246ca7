"""How far new values lie from those that a model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def _values(rows: DataFrame, features: tuple[str, ...], *keep: str) -> DataFrame:
    """One row per feature and value, NaN counting as missing."""
    each = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.nanvl(f, F.lit(None)).alias("value")) for f in features)))
    return rows.select(*keep, each.alias("x")).select(*keep, "x.*")


def _with_shares(counts: DataFrame) -> DataFrame:
    """For every (feature, value, n) the shares of all n at smaller values (``below``) and up to this one (``upto``).

    A feature may have very many values, so they are added up in two steps: first the whole
    numbers they begin with, then the values of each.
    """
    chunk = F.floor("value").alias("chunk")
    earlier = Window.partitionBy("feature").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = counts.groupBy("feature", chunk).agg(F.sum("n").alias("own")).select(
        "feature", "chunk", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    total = counts.groupBy("feature").agg(F.sum("n").alias("total"))
    so_far = Window.partitionBy("feature", "chunk").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.col("before") + F.sum("n").over(so_far)
    return counts.select("*", chunk).join(chunks, ["feature", "chunk"]).join(total, "feature").select(
        "feature", "value", ((upto - F.col("n")) / F.col("total")).alias("below"), (upto / F.col("total")).alias("upto"))


def daily_drift(incoming: DataFrame, history: DataFrame, features: tuple[str, ...], day: str = "day") -> DataFrame:
    """For each day and feature the largest gap between the shares of values up to any number, that day and in ``history``.

    Returns ``day``, ``feature``, ``n_values``, ``n_missing`` and ``distance`` from 0 to 1 (the Kolmogorov-Smirnov distance), which is null
    if either side has no value. Both sides are reduced to counts of distinct values before
    they are compared, and only at the day's own values: between those the day's share stands still.
    """
    rows = _values(incoming, features, day)
    days = rows.groupBy(day, "feature").agg(F.count("value").alias("n_values"), F.count_if(F.col("value").isNull()).alias("n_missing"))
    own = rows.where("value is not null").groupBy(day, "feature", "value").agg(F.count(F.lit(1)).alias("n_day"))
    past = _values(history, features).where("value is not null").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    known = past.union(own.select("feature", "value", F.lit(0).cast("long")).distinct()).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy(day, "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("n_day").over(so_far) / F.sum("n_day").over(Window.partitionBy(day, "feature"))
    before = F.coalesce(F.lag("share").over(Window.partitionBy(day, "feature").orderBy("value")), F.lit(0.0))
    gaps = own.withColumn("share", share).withColumn("before", before).join(_with_shares(known), ["feature", "value"])
    largest = gaps.groupBy(day, "feature").agg(
        F.max(F.greatest(F.abs(F.col("share") - F.col("upto")), F.abs(F.col("before") - F.col("below")))).alias("distance"))
    return days.join(largest, [day, "feature"], "left").select(day, "feature", "n_values", "n_missing", "distance")
