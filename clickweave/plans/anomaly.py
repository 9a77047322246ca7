"""Purchase anomaly detection: clustering the stored history, labelling it,
learning the labels with a decision tree, and scoring batches and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.functions import cents, cents_to_double, utc_date
from clickweave.operators import conform as cf
from clickweave.operators import messages as msg
from clickweave.operators import tree as tr
from clickweave.operators.drift import daily_drift
from clickweave.operators.kmeans import FEATURES, ClusterModel, clustering_cost, complete_rows, fit_clusters
from clickweave.operators.spend import purchase_features as stored_purchase_features
from clickweave.plans import common as c
from clickweave.session import fresh_dir
from clickweave.sources.sinks import name_current, read_current, write_new_version
from clickweave.sources.tables import scan_days
from clickweave.streaming import jobs
from clickweave.streaming.common import run_stages, start_stages

FIT_SCHEMA = "centroid_id bigint, n_rows bigint, tax double, shipping double, value double"
SEED = 42


# ------------------------------------------------------------------ k-means

def _features_with(events: DataFrame, *extra: str) -> DataFrame:
    p = F.col("ecommerce.purchase")
    return (events.where(F.col("event") == "purchase")
                  .select(*extra, p["tax"].alias("tax"), p["shipping"].alias("shipping"),
                          p["value"].alias("value")))


def clustering_model(spark: SparkSession, root: str) -> ClusterModel | None:
    """The two-cluster model of the purchases stored now, also saved
    (standardisation, centres, numbering) under the shared folder."""
    model = fit_clusters(stored_purchase_features(c.stored(spark, root)))
    if model is not None:
        model.save(spark, f"{fresh_dir(spark, 'models')}/kmeans/current")
    return model


def _fit_rows(spark: SparkSession, model: ClusterModel | None) -> DataFrame:
    return model.summary(spark) if model is not None else spark.createDataFrame([], FIT_SCHEMA)


def _centroid(model: ClusterModel | None):
    return model.centroid_id() if model is not None else F.lit(None).cast("bigint")


def kmeans_fit(spark: SparkSession, root: str) -> DataFrame:
    """The two clusters of the stored purchases: sizes and centres in original units."""
    return _fit_rows(spark, clustering_model(spark, root))


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each stored purchase with the id of its nearest cluster centre (1 is the anomaly cluster)."""
    model = clustering_model(spark, root)
    return (stored_purchase_features(c.stored(spark, root))
            .withColumn("centroid_id", _centroid(model)))


def labelled_purchases(spark: SparkSession, root: str) -> DataFrame:
    """anomaly (cluster 1, else FALSE), tax, shipping, value per stored purchase."""
    return (kmeans_assign(spark, root)
            .select(F.coalesce(F.col("centroid_id") == 1, F.lit(False)).alias("anomaly"),
                    "tax", "shipping", "value"))


def label_anomalies(spark: SparkSession, root: str, table_dir: str | None = None,
                    name: str = "labelled_purchases") -> DataFrame:
    """Stores the labelled training table as a new version, lets ``name`` mean it
    instead of an older one, and returns the stored rows."""
    table_dir = table_dir or fresh_dir(spark, name)
    write_new_version(labelled_purchases(spark, root), table_dir)
    name_current(spark, table_dir, name)
    return read_current(spark, table_dir)


def kmeans_training_job(spark: SparkSession, root: str, version: str = "v20260316",
                        model_dir: str | None = None) -> DataFrame:
    """Fits, saves under ``<model_dir>/kmeans/<version>`` (earlier versions
    are left in place and an existing version is never replaced), reloads,
    and checks the reloaded model assigns every stored purchase to the same
    cluster. Without ``model_dir`` a new folder under the shared folder is used."""
    model = fit_clusters(stored_purchase_features(c.stored(spark, root)))
    if model is None:
        return spark.createDataFrame([], FIT_SCHEMA + ", model_version string")
    path = f"{model_dir or fresh_dir(spark, 'models')}/kmeans/{version}"
    model.save(spark, path)
    reloaded = ClusterModel.load(spark, path)
    feats = stored_purchase_features(c.stored(spark, root))
    differ = feats.where(~model.centroid_id().eqNullSafe(reloaded.centroid_id())).limit(1).count()
    if differ:
        raise RuntimeError("reloaded clustering model assigns differently")
    return reloaded.summary(spark).withColumn("model_version", F.lit(version))


def kmeans_cost_by_k(spark: SparkSession, root: str) -> DataFrame:
    """Clustering cost for k = 1..6, to choose the number of clusters."""
    rows = clustering_cost(stored_purchase_features(c.stored(spark, root)))
    return spark.createDataFrame(rows, "k int, cost double")


def score_batch_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: each purchase message of the topic (first deliveries only)
    flagged by the stored-history clustering model."""
    model = clustering_model(spark, root)
    events = cf.accepted_events(c.messages(spark, root), keep=["seq", "message_id"])
    feats = msg.first_by_message(_features_with(events, "seq", "message_id")).drop("message_id")
    cid = _centroid(model)
    return feats.select("seq", *FEATURES, F.when(cid == 1, True).when(cid == 2, False).alias("anomaly"))


def _kmeans_flag(model: ClusterModel | None):
    cid = _centroid(model)
    return lambda df: df.withColumn("anomaly", F.when(cid.isNotNull(), cid == 1))


def score_stream_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Runs the push scoring job with the clustering model and returns the scored table."""
    out = fresh_dir(spark, "score_kmeans")
    model = clustering_model(spark, root)
    run_stages(jobs.push_stages(c.envelope_stream(spark, root), out, anomaly_flag=_kmeans_flag(model)))
    return spark.read.parquet(f"{out}/scored")


def start_live_scoring(messages: DataFrame, history: DataFrame, folder: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """The always-on job: stores every message of an endless stream and scores each purchase as it arrives.

    The clustering model is fitted on ``history``, stored events, before the stream starts. Accepted events go to
    ``<folder>/events``, refused messages to ``<folder>/rejects`` and scored purchases to ``<folder>/scored``. The
    queries run until they are stopped, and go on where they were when started again on the same folder.
    """
    model = fit_clusters(stored_purchase_features(history))
    return start_stages(jobs.topic_stages(messages, folder, trigger or {"processingTime": "0 seconds"}, _kmeans_flag(model)))


def anomaly_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of stored purchases in the anomaly cluster, per UTC day."""
    model = clustering_model(spark, root)
    feats = _features_with(c.stored(spark, root), "event_datetime")
    flagged = F.coalesce(_centroid(model) == 1, F.lit(False))
    return (feats.groupBy(utc_date(F.col("event_datetime")).alias("event_date"))
                 .agg(F.count(F.lit(1)).alias("n_purchases"),
                      F.count(F.when(flagged, F.lit(1))).alias("n_anomalies"))
                 .withColumn("anomaly_share", F.col("n_anomalies") / F.col("n_purchases")))


def anomalous_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with purchases in the anomaly cluster, with counts and flagged value."""
    model = clustering_model(spark, root)
    feats = _features_with(c.stored(spark, root), "user_id")
    flagged = F.coalesce(_centroid(model) == 1, F.lit(False))
    per_user = (feats.groupBy("user_id")
                     .agg(F.count(F.lit(1)).alias("n_purchases"),
                          F.count(F.when(flagged, F.lit(1))).alias("n_anomalies"),
                          F.sum(F.when(flagged, cents(F.col("value")))).alias("_cents")))
    return (per_user.where(F.col("n_anomalies") > 0)
                    .select("user_id", "n_purchases", "n_anomalies",
                            cents_to_double(F.coalesce(F.col("_cents"), F.lit(0).cast("decimal(38,2)")))
                            .alias("anomalous_value")))


def kmeans_retrain_recent_days(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Refits the clustering on the last ``days`` UTC days of stored events,
    reading only those days."""
    latest = c.stored(spark, root).agg(utc_date(F.max("event_datetime")).alias("d")).first()["d"]
    if latest is None:
        return spark.createDataFrame([], FIT_SCHEMA)
    from datetime import timedelta
    recent = scan_days(c.stored(spark, root), latest - timedelta(days=days - 1), latest)
    return _fit_rows(spark, fit_clusters(stored_purchase_features(recent)))


def feature_drift_daily(spark: SparkSession, root: str) -> DataFrame:
    """How far each day's incoming purchases lie from the stored history, to tell when the models need retraining."""
    accepted = cf.accepted_events(c.messages(spark, root), keep=["seq", "message_id", "publish_time"])
    incoming = msg.first_by_message(_features_with(accepted, "seq", "message_id", utc_date(F.col("publish_time")).alias("day")))
    return daily_drift(incoming, stored_purchase_features(c.stored(spark, root)), FEATURES)


# --------------------------------------------------------------------- tree

def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """The side, 'train' or 'test', of each labelled purchase, from a hash of its id."""
    return tr.train_test_split(c.labels(spark, root), 0.25, SEED).select("purchase_id", "split")


def _split_labels(spark: SparkSession, root: str) -> DataFrame:
    return tr.train_test_split(c.labels(spark, root), 0.25, SEED)


def anomaly_tree(spark: SparkSession, root: str):
    """The tree fitted on the training side of the labelled table as it is now,
    also saved under the shared folder."""
    train = _split_labels(spark, root).where(F.col("split") == "train")
    model = tr.fit_tree(train)
    model.write().save(f"{fresh_dir(spark, 'models')}/tree/current")
    return model


def tree_fit(spark: SparkSession, root: str) -> DataFrame:
    """The tree's class for each training row, beside its label."""
    model = anomaly_tree(spark, root)
    train = complete_rows(_split_labels(spark, root).where(F.col("split") == "train"))
    return tr.predict(model, train).select("purchase_id", "anomaly", "predicted")


def tree_predict(spark: SparkSession, root: str) -> DataFrame:
    """The tree's class for every labelled purchase (NULL without all features)."""
    model = anomaly_tree(spark, root)
    return tr.predict(model, c.labels(spark, root)).select("purchase_id", "anomaly", "predicted")


def _test_scored(spark: SparkSession, root: str) -> DataFrame:
    model = anomaly_tree(spark, root)
    test = complete_rows(_split_labels(spark, root).where(F.col("split") == "test"))
    return tr.predict(model, test)


def model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out accuracy of the tree on the test side."""
    return tr.accuracy(_test_scored(spark, root))


def tree_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True and false positives and negatives of the tree on the test side."""
    return tr.confusion_cells(_test_scored(spark, root), "anomaly", "predicted")


def tree_training_job(spark: SparkSession, root: str, version: str = "v20260316",
                      model_dir: str | None = None) -> DataFrame:
    """Splits, fits, evaluates on the test side, saves model and metrics under
    ``<model_dir>/tree/<version>``, reloads the model and checks it predicts
    the same classes. Earlier versions are kept; an existing one is never
    replaced."""
    from pyspark.ml import PipelineModel
    split = complete_rows(_split_labels(spark, root))
    is_test = F.col("split") == "test"
    model = tr.fit_tree(split.where(~is_test))
    scored = tr.predict(model, split)
    correct = (F.col("anomaly") == F.col("predicted")).cast("double")
    metrics = scored.agg(
        F.count(F.when(~is_test, F.lit(1))).alias("n_train"),
        F.count(F.when(is_test, F.lit(1))).alias("n_test"),
        F.avg(F.when(is_test, correct)).alias("accuracy"),
        F.avg(F.when(is_test & F.col("anomaly"), F.col("predicted").cast("double"))).alias("recall"),
    ).select(F.lit(version).alias("model_version"), "n_train", "n_test", "accuracy", "recall")
    base = f"{model_dir or fresh_dir(spark, 'models')}/tree/{version}"
    model.write().save(f"{base}/model")
    metrics.coalesce(1).write.mode("errorifexists").json(f"{base}/metrics")
    reloaded = PipelineModel.load(f"{base}/model")
    both = tr.predict(reloaded, tr.predict(model, split, out="fitted"), out="reloaded")
    if both.where(~F.col("fitted").eqNullSafe(F.col("reloaded"))).limit(1).count():
        raise RuntimeError("reloaded tree predicts differently")
    return spark.read.schema("model_version string, n_train bigint, n_test bigint, accuracy double, "
                             "recall double").json(f"{base}/metrics")


def _tree_flag(model):
    return lambda df: tr.predict(model, df, out="anomaly")


def score_stream_tree(spark: SparkSession, root: str) -> DataFrame:
    """Runs the push scoring job with the tree and returns its own scored table."""
    out = fresh_dir(spark, "score_tree")
    model = anomaly_tree(spark, root)
    run_stages(jobs.push_stages(c.envelope_stream(spark, root), out, anomaly_flag=_tree_flag(model)))
    return spark.read.parquet(f"{out}/scored")


def score_batch_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every stored purchase flagged by the tree trained on the labelled table."""
    model = anomaly_tree(spark, root)
    feats = stored_purchase_features(c.stored(spark, root))
    return tr.predict(model, feats, out="anomaly").select(*FEATURES, "anomaly")


def model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the clustering model and the tree agree on the stored purchases."""
    kmeans = clustering_model(spark, root)
    tree = anomaly_tree(spark, root)
    feats = complete_rows(stored_purchase_features(c.stored(spark, root)))
    both = tr.predict(tree, feats.withColumn("kmeans_anomaly", _centroid(kmeans) == 1), out="tree_anomaly")
    return tr.confusion_cells(both, "kmeans_anomaly", "tree_anomaly")


def anomaly_detection_chain(spark: SparkSession, root: str) -> DataFrame:
    """Clusters label the stored purchases, the tree learns the labels on a
    75/25 split keyed by each row's values, and hold-out accuracy is reported.
    The labelled table and the tree are written for later scoring."""
    base = fresh_dir(spark, "anomaly_chain")
    write_new_version(labelled_purchases(spark, root), f"{base}/labelled")
    labelled = complete_rows(read_current(spark, f"{base}/labelled"))
    keys = [F.col(x) for x in ("anomaly", *FEATURES)]
    split = labelled.withColumn("split", tr.split_side(SEED, 0.25, *keys))
    is_test = F.col("split") == "test"
    model = tr.fit_tree(split.where(~is_test))
    model.write().save(f"{base}/tree")
    scored = tr.predict(model, split)
    return scored.agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count(F.when(F.col("anomaly"), F.lit(1))).alias("n_anomalies"),
        F.count(F.when(is_test, F.lit(1))).alias("n_test"),
        F.avg(F.when(is_test, (F.col("anomaly") == F.col("predicted")).cast("double"))).alias("accuracy"),
    )


# Expected-result SQL (DuckDB dialect) for the repeatable split: the md5 of
# '42|<purchase_id>', its first 13 hex digits as a fraction of 16^13.
TRAIN_TEST_SPLIT_SQL = """
SELECT purchase_id,
       CASE WHEN CAST(('0x' || substr(md5('42|' || CAST(purchase_id AS VARCHAR)), 1, 13)) AS BIGINT)
                 / 4503599627370496.0 < 0.25 THEN 'test' ELSE 'train' END AS split
FROM anomaly_labels
"""
