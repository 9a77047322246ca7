"""Two-cluster purchase clustering on tax, shipping and value.

Features are standardised (minus mean, divided by standard deviation; a
constant feature becomes 0) and split into two clusters from many starts, each
followed until its cost no longer falls. Clusters are numbered from
1: cluster 1 has fewer rows (on a tie, the larger value centre) and is the
anomaly cluster. Scoring is a plain column expression (squared distance to
each centre, ties to the smaller id), so it runs inside generated code on
batch and streaming DataFrames without a Python round trip.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from itertools import product

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

FEATURES = ("tax", "shipping", "value")
START_QUANTILES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 0.99, 0.995, 0.999)


@dataclass
class ClusterModel:
    """Standardisation, centres (standardised space, index 0 is cluster 1)
    and the cluster sizes and original-unit means of the fit."""

    features: tuple[str, ...]
    mean: list[float]
    std: list[float]
    centres: list[list[float]]
    n_rows: list[int] = field(default_factory=list)
    means: list[list[float]] = field(default_factory=list)

    def standardised(self) -> list[Column]:
        return [((F.col(c) - F.lit(m)) / F.lit(s)) if s > 0 else F.lit(0.0)
                for c, m, s in zip(self.features, self.mean, self.std)]

    def centroid_id(self) -> Column:
        """Id of the nearest centre (ties to the smaller id); NULL when a
        feature is NULL."""
        z = self.standardised()
        dists = [sum(((zi - F.lit(ci)) * (zi - F.lit(ci)) for zi, ci in zip(z, centre)), F.lit(0.0))
                 for centre in self.centres]
        best = F.lit(1).cast("bigint")
        best_d = dists[0]
        for k in range(1, len(dists)):
            closer = dists[k] < best_d
            best = F.when(closer, F.lit(k + 1).cast("bigint")).otherwise(best)
            best_d = F.when(closer, dists[k]).otherwise(best_d)
        missing = F.lit(False)
        for c in self.features:
            missing = missing | F.col(c).isNull()
        return F.when(~missing, best)

    def is_anomaly(self) -> Column:
        """TRUE for cluster 1, FALSE for another cluster, NULL without features."""
        return self.centroid_id() == F.lit(1)

    def summary(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, self.n_rows[i], *self.means[i]) for i in range(len(self.centres))]
        schema = "centroid_id bigint, n_rows bigint, " + ", ".join(f"{c} double" for c in self.features)
        return spark.createDataFrame(rows, schema)

    def to_json(self) -> str:
        return json.dumps({"features": list(self.features), "mean": self.mean, "std": self.std,
                           "centres": self.centres, "n_rows": self.n_rows, "means": self.means})

    @staticmethod
    def from_json(text: str) -> "ClusterModel":
        d = json.loads(text)
        return ClusterModel(tuple(d["features"]), d["mean"], d["std"], d["centres"],
                            d["n_rows"], d["means"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the model as one JSON row, to any storage Spark can write."""
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1) \
            .write.mode("errorifexists").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ClusterModel":
        return ClusterModel.from_json(spark.read.text(path).first()[0])


def complete_rows(df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Rows whose features are all non-NULL."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _standardisation(rows: DataFrame, features: tuple[str, ...]):
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"),
                 F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    aggs.append(F.count(F.lit(1)).alias("n"))
    r = rows.agg(*aggs).first()
    mean = [float(r[f"m_{c}"] or 0.0) for c in features]
    std = [float(r[f"s_{c}"] or 0.0) for c in features]
    varied = r["n"] and any(r[f"lo_{c}"] != r[f"hi_{c}"] for c in features)
    return mean, std, bool(varied)


Plane = tuple[list[float], float]


def _split_means(rows: DataFrame, planes: list[Plane]) -> list[tuple[float, list[list[float]]] | None]:
    """For each plane the cost and the two centres of the weighted rows on its sides, None where one side is empty.

    A plane is a direction and how far along it the rows are cut.
    """
    z = [c for c in rows.columns if c != "weight"]
    all_planes = F.array(*(F.struct(*map(F.lit, direction), F.lit(cut).alias("cut")) for direction, cut in planes))
    along = sum((F.col(f"plane.col{i + 1}") * F.col(c) for i, c in enumerate(z)), F.lit(0.0))
    squares = sum((F.col(c) * F.col(c) for c in z), F.lit(0.0))
    sums = rows.select(*rows.columns, F.posexplode(all_planes).alias("split", "plane")).groupBy(
        "split", (along > F.col("plane.cut")).alias("second")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("weight") * squares).alias("square"),
        *(F.sum(F.col("weight") * F.col(c)).alias(c) for c in z)).collect()
    found = {(r["split"], r["second"]): r for r in sums}
    out = []
    for i in range(len(planes)):
        two = [found.get((i, side)) for side in (False, True)]
        if None in two:
            out.append(None)
            continue
        centres = [[r[c] / r["n"] for c in z] for r in two]
        out.append((sum(r["square"] - r["n"] * sum(x * x for x in c) for r, c in zip(two, centres)), centres))
    return out


def _best_split(rows: DataFrame) -> list[list[float]]:
    """The two centres of the cheapest split found from many starts.

    Each start cuts the rows along one feature, or along all of them taken with either sign, in the
    middle or at a quantile from the lowest to the highest. All starts are moved on together, one pass over the rows a round, each until its cost
    no longer falls; starts that have come together go on as one.
    """
    z = [c for c in rows.columns if c != "weight"]
    directions = [[float(i == k) for i in range(len(z))] for k in range(len(z))]
    directions += [[1.0, *signs] for signs in product((1.0, -1.0), repeat=len(z) - 1)] * (len(z) > 1)
    along = [sum((F.col(c) * w for c, w in zip(z, direction)), F.lit(0.0)) for direction in directions]
    cuts = rows.agg(*(F.percentile_approx(x, list(START_QUANTILES), 10_000) for x in along),
                    *(F.min(x) / 2 + F.max(x) / 2 for x in along)).first()
    planes = [(w, cut) for i, w in enumerate(directions) for cut in sorted({*cuts[i], cuts[i + len(along)]})]
    costs, best = [float("inf")] * len(planes), None
    while planes:
        moved = {}
        for before, found in zip(costs, _split_means(rows, planes)):
            if found is not None:
                best = min(best or found, found)
                if found[0] < before * (1 - 1e-12):
                    moved[str([[round(x, 9) for x in centre] for centre in found[1]])] = found
        costs = [cost for cost, _ in moved.values()]
        # The rows nearer to the second centre lie beyond the plane halfway between both.
        planes = [([y - x for x, y in zip(a, b)], sum(y * y - x * x for x, y in zip(a, b)) / 2) for _, (a, b) in moved.values()]
    return best[1]


def fit_clusters(features_df: DataFrame, features: tuple[str, ...] = FEATURES) -> ClusterModel | None:
    """Splits the rows whose features are all non-NULL into the two clusters of the least total squared distance.

    Equal rows are counted and then treated as one. Returns None when there are fewer than two distinct feature rows.
    """
    rows = complete_rows(features_df.select(*features), features)
    mean, std, varied = _standardisation(rows, features)
    if not varied:
        return None
    proto = ClusterModel(features, mean, std, [])
    distinct = rows.groupBy(*features).agg(F.count(F.lit(1)).alias("weight"))
    z = distinct.select(*[c.alias(f"z_{n}") for c, n in zip(proto.standardised(), features)], "weight").persist()
    try:
        centres = _best_split(z)
    finally:
        z.unpersist()
    return _renumber(ClusterModel(features, mean, std, centres), rows)


def _renumber(model: ClusterModel, rows: DataFrame) -> ClusterModel:
    """Sizes and original-unit means per cluster; cluster 1 is the smaller
    one, ties going to the larger value centre."""
    stats = (rows.withColumn("cid", model.centroid_id()).groupBy("cid")
                 .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in model.features])
                 .collect())
    by_id = {r["cid"]: r for r in stats}
    value_idx = model.features.index("value") if "value" in model.features else len(model.features) - 1
    order = sorted(range(len(model.centres)),
                   key=lambda i: (by_id[i + 1]["n"] if (i + 1) in by_id else 0,
                                  -(by_id[i + 1][model.features[value_idx]] if (i + 1) in by_id
                                    else model.centres[i][value_idx])))
    centres = [model.centres[i] for i in order]
    n_rows = [int(by_id[i + 1]["n"]) if (i + 1) in by_id else 0 for i in order]
    means = [[float(by_id[i + 1][c]) if (i + 1) in by_id else None for c in model.features] for i in order]
    return ClusterModel(model.features, model.mean, model.std, centres, n_rows, means)


def clustering_cost(features_df: DataFrame, ks: tuple[int, ...] = (1, 2, 3, 4, 5, 6), seed: int = 42,
                    features: tuple[str, ...] = FEATURES) -> list[tuple[int, float]]:
    """Within-cluster sum of squared standardised distances for each k."""
    rows = complete_rows(features_df.select(*features), features)
    mean, std, _ = _standardisation(rows, features)
    proto = ClusterModel(features, mean, std, [])
    z = rows.select(*[c.alias(f"z_{n}") for c, n in zip(proto.standardised(), features)])
    vec = VectorAssembler(inputCols=[f"z_{n}" for n in features], outputCol="features").transform(z)
    vec = vec.select("features").persist()
    try:
        out = []
        n = vec.count()
        for k in ks:
            if k > n:
                continue
            if k == 1:
                total = rows.agg(sum(F.sum(c * c) for c in proto.standardised()).alias("c")).first()["c"]
                out.append((k, float(total or 0.0)))
            else:
                out.append((k, float(KMeans(k=k, seed=seed, maxIter=50, featuresCol="features")
                                     .fit(vec).summary.trainingCost)))
        return out
    finally:
        vec.unpersist()
