"""Decision tree that learns the anomaly label from tax, shipping and value,
plus the repeatable train/test split and the evaluation reports."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from clickweave.functions import unit_hash
from clickweave.operators.kmeans import FEATURES, complete_rows


def split_side(seed: int, test_fraction: float, *keys: Column) -> Column:
    """'test' or 'train' from a hash of the seed and the keys only, so a row's
    side never depends on other rows, partitioning or order."""
    return F.when(unit_hash(seed, *keys) < F.lit(float(test_fraction)), F.lit("test")) \
            .otherwise(F.lit("train"))


def train_test_split(labelled: DataFrame, test_fraction: float = 0.25, seed: int = 42,
                     key: str = "purchase_id") -> DataFrame:
    """Adds ``split``: 'train' or 'test', decided by the row key and the seed."""
    return labelled.withColumn("split", split_side(seed, test_fraction, F.col(key)))


def fit_tree(train: DataFrame, label: str = "anomaly", features: tuple[str, ...] = FEATURES,
             max_bins: int = 1024, max_depth: int = 30, seed: int = 42) -> PipelineModel:
    """A single Gini classification tree, grown until leaves are pure or
    cannot be split (depth capped at MLlib's 30). Features are assembled by
    name; rows with a NULL feature are not used."""
    rows = complete_rows(train, features).withColumn("label", F.col(label).cast("double"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1,
                                  minInfoGain=0.0, seed=seed)
    return Pipeline(stages=[assembler, tree]).fit(rows)


def predict(model: PipelineModel, df: DataFrame, out: str = "predicted",
            features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Adds the tree's class as a boolean; NULL when a feature is NULL."""
    missing = F.lit(False)
    for c in features:
        missing = missing | F.col(c).isNull()
    scored = model.transform(df)
    result = scored.withColumn(out, F.when(~missing, F.col("prediction") == F.lit(1.0)))
    return result.drop("features", "rawPrediction", "probability", "prediction")


def accuracy(scored: DataFrame, label: str = "anomaly", predicted: str = "predicted") -> DataFrame:
    """n, n_correct and accuracy over rows with a prediction."""
    rows = scored.where(F.col(predicted).isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("n"),
                    F.count(F.when(F.col(label) == F.col(predicted), F.lit(1))).alias("n_correct")) \
               .withColumn("accuracy", F.col("n_correct") / F.col("n"))


def confusion_cells(scored: DataFrame, a: str, b: str, out_a: str | None = None,
                    out_b: str | None = None) -> DataFrame:
    """Exactly four rows, one per pair of boolean values of ``a`` and ``b``,
    with the number of rows in each cell (0 when empty)."""
    out_a, out_b = out_a or a, out_b or b
    cells = [(x, y) for x in (True, False) for y in (True, False)]
    aggs = [F.count(F.when((F.col(a) == F.lit(x)) & (F.col(b) == F.lit(y)), F.lit(1))).alias(f"c{i}")
            for i, (x, y) in enumerate(cells)]
    stack_args = ", ".join(f"{str(x).lower()}, {str(y).lower()}, c{i}" for i, (x, y) in enumerate(cells))
    return scored.agg(*aggs).selectExpr(f"stack(4, {stack_args}) as ({out_a}, {out_b}, n)")
