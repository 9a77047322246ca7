"""Clustering and tree checks: optimality of the split, numbering, laws
between the jobs, and hold-out quality bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.operators.kmeans import fit_clusters
from clickweave.plans import anomaly
from clickweave.sources.tables import read_table


def _features(spark, root):
    rows = (read_table(spark, root, "stored_events").where("event = 'purchase'")
            .select("ecommerce.purchase.tax", "ecommerce.purchase.shipping", "ecommerce.purchase.value")
            .dropna().collect())
    return np.array([[r.tax, r.shipping, r.value] for r in rows], dtype=float)


def _sse(z, labels):
    return sum(((z[labels == k] - z[labels == k].mean(axis=0)) ** 2).sum() for k in set(labels))


def _best_threshold_split(z):
    """Lowest cost among all threshold splits along each axis and the first
    principal direction (exhaustive over the sorted rows)."""
    u, s, vt = np.linalg.svd(z - z.mean(axis=0), full_matrices=False)
    best = np.inf
    for direction in list(np.eye(z.shape[1])) + [vt[0]]:
        proj = z @ direction
        order = np.argsort(proj)
        zs = z[order]
        csum, csq = np.cumsum(zs, axis=0), np.cumsum((zs ** 2).sum(axis=1))
        n = len(zs)
        for i in range(1, n):
            left = csq[i - 1] - (csum[i - 1] ** 2).sum() / i
            rt = csq[-1] - csq[i - 1] - ((csum[-1] - csum[i - 1]) ** 2).sum() / (n - i)
            best = min(best, left + rt)
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kmeans_split_is_best(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    x = _features(spark, root)
    std = x.std(axis=0)
    z = np.where(std > 0, (x - x.mean(axis=0)) / np.where(std > 0, std, 1), 0.0)
    model = fit_clusters(read_table(spark, root, "stored_events").where("event = 'purchase'")
                         .select("ecommerce.purchase.tax", "ecommerce.purchase.shipping",
                                 "ecommerce.purchase.value"))
    centres = np.array(model.centres)
    labels = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert _sse(z, labels) <= _best_threshold_split(z) + 1e-6
    fit = {r.centroid_id: r for r in anomaly.kmeans_fit(spark, root).collect()}
    assert fit[1].n_rows <= fit[2].n_rows
    assert fit[1].n_rows == int((labels == 0).sum())
    assert fit[1].value == pytest.approx(x[labels == 0][:, 2].mean())


def test_small_splits_match_all_splits(spark):
    """Of all ways to split eleven random rows, some of them repeated, the cheapest is found."""
    rng = np.random.default_rng(4)
    for _ in range(3):
        x = rng.normal(size=(11, 3)) * rng.choice([1, 3], size=(11, 1))
        x = x[[*range(11), 3, 3, 5]]
        model = fit_clusters(spark.createDataFrame(x.tolist(), "tax double, shipping double, value double"))
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        nearest = np.argmin(((z[:, None, :] - np.array(model.centres)[None, :, :]) ** 2).sum(axis=2), axis=1)
        splits = ((m >> np.array([*range(11), 3, 3, 5])) & 1 for m in range(1, 1024))
        assert _sse(z, nearest) == pytest.approx(min(_sse(z, s) for s in splits))


def test_assign_label_and_rate_laws(spark, sf001):
    fit = {r.centroid_id: r.n_rows for r in anomaly.kmeans_fit(spark, sf001).collect()}
    assign = anomaly.kmeans_assign(spark, sf001)
    assert assign.where("centroid_id = 1").count() == fit[1]
    labelled = anomaly.label_anomalies(spark, sf001)
    assert labelled.count() == assign.count()
    assert labelled.where("anomaly").count() == fit[1]
    rate = anomaly.anomaly_rate_daily(spark, sf001).agg(F.sum("n_anomalies"), F.sum("n_purchases")).first()
    assert rate[0] == fit[1] and rate[1] == assign.count()
    users = anomaly.anomalous_users(spark, sf001).agg(F.sum("n_anomalies")).first()[0]
    assert users == fit[1]


def test_training_job_reloads(spark, sf001, tmp_path):
    out = anomaly.kmeans_training_job(spark, sf001, "v1", str(tmp_path)).collect()
    assert {r.model_version for r in out} == {"v1"} and len(out) == 2
    anomaly.kmeans_training_job(spark, sf001, "v2", str(tmp_path)).collect()
    assert sorted(p.name for p in (tmp_path / "kmeans").iterdir()) == ["v1", "v2"]
    with pytest.raises(Exception):
        anomaly.kmeans_training_job(spark, sf001, "v1", str(tmp_path))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_tree_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    train = anomaly.tree_fit(spark, root)
    n = train.count()
    assert train.where("anomaly = predicted").count() >= 0.995 * n
    pos = train.where("anomaly").count()
    if pos >= 20:
        assert train.where("anomaly and predicted").count() >= 0.95 * pos
    acc = anomaly.model_accuracy(spark, root).first()
    if acc.n >= 100:
        assert acc.accuracy >= 0.99
    cells = anomaly.tree_confusion_matrix(spark, root).collect()
    assert len(cells) == 4 and sum(c.n for c in cells) == acc.n
    job = anomaly.tree_training_job(spark, root, "v1").first()
    assert job.n_test == acc.n and job.accuracy == pytest.approx(acc.accuracy)


def test_split_is_repeatable(spark, sf001):
    a = anomaly.train_test_split(spark, sf001)
    b = anomaly.train_test_split(spark, sf001).repartition(7)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    t = a.where("split = 'test'").count()
    assert abs(t - 0.25 * n) <= 3 * (n * 0.25 * 0.75) ** 0.5 + 1


def test_agreement_and_chain(spark, sf001):
    cells = anomaly.model_agreement(spark, sf001).collect()
    feats = read_table(spark, sf001, "stored_events").where("event = 'purchase'").select(
        "ecommerce.purchase.tax", "ecommerce.purchase.shipping", "ecommerce.purchase.value").dropna()
    assert len(cells) == 4 and sum(c.n for c in cells) == feats.count()
    chain = anomaly.anomaly_detection_chain(spark, sf001).first()
    assert chain.n_labelled == feats.count()
    if chain.n_test >= 100:
        assert chain.accuracy >= 0.99


def test_labelled_table_is_replaced(spark, sf001):
    import tempfile
    table = tempfile.mkdtemp(prefix="labelled-") + "/t"
    first = anomaly.label_anomalies(spark, sf001, table).count()
    second = anomaly.label_anomalies(spark, sf001, table)
    assert second.count() == first == spark.table("labelled_purchases").count()
