"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickweave.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id reachable from every id that has a link.

    ``links`` holds one row per undirected link between two ids of one type, numbers or texts; loops,
    repeats and nulls are ignored. Returns (``id``, ``component``). Each pass
    points every id's larger neighbours at its smallest neighbour and then its
    smaller neighbours too, which halves long chains, so the passes grow with
    the logarithm of the longest chain. A hub's neighbours are reduced to one
    minimum per task before the shuffle and are never gathered in one place.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
        .where("u < v").distinct(), "components")
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = (both.where("u > v").join(low, "v")
                 .select(F.col("u").alias("v"), F.col("m").alias("u")))
        up = large.where("u < v").distinct()
        least = up.groupBy("v").agg(F.min("u").alias("m"))
        small = (up.join(least, "v")
                 .select(F.explode(F.array(F.struct("v", F.col("m").alias("u")),
                                           F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
                 .select("e.v", "e.u").where("u < v").distinct())
        after = stored(small, "components")
        # Done once every id hangs on one root and no root hangs on another.
        roots = after.select(F.col("u").alias("v")).distinct()
        open_ids = after.groupBy("v").count().where("count > 1").select("v").union(
            after.join(roots, "v", "left_semi").select("v"))
        edges = after
        if open_ids.isEmpty():
            break
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).union(
        edges.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct())
