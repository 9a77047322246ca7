"""Purchase spend: totals per user, every-tenth-purchase running panes and
their latest values. Money is summed exactly in cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickweave.functions import cents, cents_to_double


def stored_purchases(events: DataFrame) -> DataFrame:
    """Stored events whose name is exactly 'purchase', with ``value`` lifted out."""
    return (events.where(F.col("event") == "purchase")
                  .withColumn("value", F.col("ecommerce.purchase.value")))


def purchase_features(events: DataFrame) -> DataFrame:
    """tax, shipping and value of each stored purchase; NULLs kept."""
    p = F.col("ecommerce.purchase")
    return (events.where(F.col("event") == "purchase")
                  .select(p["tax"].alias("tax"), p["shipping"].alias("shipping"),
                          p["value"].alias("value")))


def user_spend(events: DataFrame) -> DataFrame:
    """Sum of purchase values per user (currencies are not converted)."""
    p = stored_purchases(events).where(F.col("value").isNotNull())
    return (p.groupBy("user_id")
             .agg(cents_to_double(F.sum(cents(F.col("value")))).alias("summed_value")))


def spend_by_currency(events: DataFrame) -> DataFrame:
    """Purchases and spend per user and currency (NULL currency is a group)."""
    p = stored_purchases(events).where(F.col("value").isNotNull())
    return (p.groupBy("user_id", F.col("ecommerce.purchase.currency").alias("currency"))
             .agg(F.count(F.lit(1)).alias("n_purchases"),
                  cents_to_double(F.sum(cents(F.col("value")))).alias("summed_value")))


def spend_panes(purchases: DataFrame, every: int = 10, order_by: tuple[str, ...] = ("event_datetime", "value"),
                chunk: Column | None = None, before: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each user's lifetime total at the every-th, 2*every-th ... purchase.

    ``purchases`` has user_id, value and the ``order_by`` columns. ``before`` may
    hold what each user had bought earlier: user_id, n_purchases and amount. Columns in ``keep`` are those of the
    purchase that completes a pane.

    A user may hold a large share of all rows, so the running count is not one
    window over the whole user: rows are cut into (user, ``chunk``) groups, the
    groups' counts and sums are turned into per-user offsets over the much
    smaller chunk table, and the running totals are then computed inside each
    chunk. Only chunks that contain a multiple of ``every`` take part in the
    second pass. A chunk must hold neighbours in the order; by default it is an hour of its first column.
    """
    if chunk is None:
        chunk = F.floor(F.unix_micros(F.col(order_by[0])) / F.lit(3_600_000_000)).cast("bigint")
    p = (purchases.select("user_id", *dict.fromkeys((*order_by, "value", *keep)))
                  .withColumn("chunk", chunk)
                  .withColumn("cents", cents(F.col("value"))))

    per_chunk = p.groupBy("user_id", "chunk").agg(F.count(F.lit(1)).alias("n_chunk"),
                                                  F.sum("cents").alias("cents_chunk"))
    nothing = F.lit(0).cast("decimal(38,2)")
    if before is None:
        per_chunk = per_chunk.withColumns({"n_purchases": F.lit(0), "amount": nothing})
    else:
        per_chunk = per_chunk.join(before.select("user_id", "n_purchases", "amount"), "user_id", "left")
    earlier = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda part, start, zero: F.coalesce(F.sum(part).over(earlier), zero) + F.coalesce(start, zero)
    offsets = (per_chunk
               .withColumn("n_before", sum_before("n_chunk", "n_purchases", F.lit(0)))
               .withColumn("cents_before", sum_before("cents_chunk", "amount", nothing))
               .where(F.floor((F.col("n_before") + F.col("n_chunk")) / every)
                      > F.floor(F.col("n_before") / every))
               .select("user_id", "chunk", "n_before", "cents_before"))

    in_order = Window.partitionBy("user_id", "chunk").orderBy(*order_by)
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (p.join(offsets, ["user_id", "chunk"])
             .withColumn("n_purchases", F.col("n_before") + F.row_number().over(in_order))
             .withColumn("total", F.col("cents_before") + F.sum("cents").over(running))
             .where(F.col("n_purchases") % every == 0)
             .select("user_id", F.col("n_purchases").cast("bigint").alias("n_purchases"),
                     cents_to_double(F.col("total")).alias("summed_value"), *keep))


def spend_panes_batch(events: DataFrame, every: int = 10) -> DataFrame:
    """Replays the every-tenth-purchase panes over a stored events table;
    purchases are taken in event time, then value order."""
    p = stored_purchases(events).where(F.col("value").isNotNull())
    return spend_panes(p, every=every)


def latest_user_spend(panes: DataFrame) -> DataFrame:
    """Each user's latest pane: the one with the most purchases. Panes are
    running totals, so they are never summed."""
    last = F.max_by(F.struct("n_purchases", "summed_value"), F.col("n_purchases"))
    return panes.groupBy("user_id").agg(last.alias("p")).select("user_id", "p.*")
