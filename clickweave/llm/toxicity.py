"""Toxic documents by weak supervision: many simple voters, one label model, one classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.texthash import LETTER, small_batches, span_hashes, text_buffer, word_bounds
from clickweave.session import stored

STEM_BYTES = (4, 5, 6, 8)
_SLOTS = 20  # bits of the table that rules out most stems that are no voters
SHOUTS = ("capitals", "exclamations", "repeated marks")


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon voters' stem hashes (sorted), and the linear classifier over all votes."""

    stems: np.ndarray
    weights: np.ndarray
    bias: float
    accuracies: np.ndarray


def _stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every whole word and of its first 4, 5, 6 and 8 bytes, with their rows."""
    raw, offsets = text_buffer(pc.utf8_lower(texts))
    starts, ends, first = word_bounds(raw, offsets, LETTER)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    hashes, rows = [span_hashes(raw, starts, ends) ^ np.uint64(1)], [row]
    for size in STEM_BYTES:
        long = ends - starts >= size
        hashes.append(span_hashes(raw, starts[long], starts[long] + size))
        rows.append(row[long])
    return np.concatenate(hashes), np.concatenate(rows)


def _patterns(texts: pa.Array) -> np.ndarray:
    """Votes of the pattern voters of :data:`SHOUTS`: mostly capitals, many exclamation marks, '!!' or '??'."""
    raw, offsets = text_buffer(texts)
    total = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])
    letters = total(LETTER[raw])
    mark = (raw == 33) | (raw == 63)
    twice = mark.copy()
    twice[1:] &= mark[:-1]
    twice[:1] = False
    return np.column_stack([2 * total((raw >= 65) & (raw <= 90)) > letters, 50 * total(raw == 33) > letters + 50,
                            total(twice) > 0])


def _votes(texts: pa.Array, stems: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and voter of every vote, each once; pattern voters come after the stems."""
    marks = np.argwhere(_patterns(texts))
    rows, voters = marks[:, 0], marks[:, 1] + len(stems)
    if len(stems):
        table = np.zeros(1 << _SLOTS, dtype=bool)
        table[stems >> np.uint64(64 - _SLOTS)] = True
        hashes, row = _stems(texts)
        maybe = table[hashes >> np.uint64(64 - _SLOTS)]
        hashes, row = hashes[maybe], row[maybe]
        at = np.minimum(np.searchsorted(stems, hashes), len(stems) - 1)
        hit = stems[at] == hashes
        rows, voters = np.concatenate([rows, row[hit]]), np.concatenate([voters, at[hit]])
    one = np.unique(rows * (len(stems) + len(SHOUTS)) + voters)
    return one // (len(stems) + len(SHOUTS)), one % (len(stems) + len(SHOUTS))


def _find_stems(sample: DataFrame, voters: int) -> np.ndarray:
    """Stems that occur in toxic documents far more often than chance explains.

    The evidence is the likelihood ratio of a stem's documents by label; it must
    outweigh the number of stems tried, so that none is expected by chance.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, row = _stems(batch["text"])
            label = batch["label"].to_numpy(zero_copy_only=False) > 0.5
            order = np.lexsort((row, hashes))
            hashes, row = hashes[order], row[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
            hashes, toxic = hashes[new], label[row[new]]
            heads = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else []
            yield pa.record_batch([
                pa.array(hashes[heads].view(np.int64) if len(hashes) else [], pa.int64()),
                pa.array(np.add.reduceat(toxic.astype(np.int64), heads) if len(hashes) else [], pa.int64()),
                pa.array(np.add.reduceat((~toxic).astype(np.int64), heads) if len(hashes) else [], pa.int64())],
                names=["stem", "toxic", "clean"])

    size = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    toxic, n = size["toxic"] or 0, size["n"]
    if not 0 < toxic < n:
        return np.zeros(0, dtype=np.uint64)
    stems = stored(sample.mapInArrow(found, "stem long, toxic long, clean long").groupBy("stem")
                   .agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")), "stems")
    gain = (f"t * ln(t / (t + c) / {toxic / n!r}D) + if(c = 0, 0, c * ln(c / (t + c) / {1 - toxic / n!r}D))")
    best = (stems.where(f"t >= 3 and t * {n - toxic!r}D > 3 * c * {toxic!r}D").withColumn("gain", F.expr(gain))
            .where(F.col("gain") > float(np.log(max(2, stems.count()))))
            .orderBy(F.desc("gain"), "stem").limit(voters).select("stem").toArrow())
    return np.sort(best["stem"].to_numpy().view(np.uint64))


def _label_model(votes: np.ndarray, labels: np.ndarray, docs: np.ndarray, rounds: int = 15,
                 annotator: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each document is toxic, and each voter's accuracy.

    A row of ``votes`` and ``labels`` stands for as many documents as ``docs`` says.

    A hidden class generates all votes. Expectation maximisation estimates how
    often each voter fires in either class; the known label is one more voter,
    of accuracy ``annotator``. Voters whose votes go together within the
    classes (a word and its stems) share their say: a vote counts one over the
    sum of the voter's squared correlations.
    """
    truth = np.where(labels > 0.5, 1.0, -1.0) * np.log(annotator / (1 - annotator))
    p = np.where(labels > 0.5, annotator, 1 - annotator)
    votes = votes.astype(np.float32)
    for _ in range(rounds):
        yes, no = docs @ p, docs @ (1 - p)
        a = ((docs * p) @ votes + 0.1) / (yes + 0.2)
        b = ((docs * (1 - p)) @ votes + 0.1) / (no + 0.2)
        expected = np.outer(p, a) + np.outer(1 - p, b)
        left = ((votes - expected) * np.sqrt(docs)[:, None]).astype(np.float32)
        size = np.sqrt((left ** 2).sum(axis=0)) + 1e-6
        together = (left.T @ left / np.outer(size, size)) ** 2
        say = 1 / np.maximum(together.sum(axis=1), 1)
        fired = say * np.log(a / b)
        silent = say * np.log((1 - a) / (1 - b))
        logit = np.log(yes / no) + truth + votes @ (fired - silent) + silent.sum()
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    prior = docs @ p / docs.sum()
    return p, (prior * a + (1 - prior) * (1 - b))


def _linear(votes: np.ndarray, target: np.ndarray, docs: np.ndarray, steps: int = 1500, rate: float = 0.1,
            decay: float = 2e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on the posterior labels by Adam."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(np.float32)
    share = docs / docs.sum()
    w, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        g = x.T @ ((1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - target) * share) + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(sample: DataFrame, voters: int = 768) -> ToxicityModel:
    """Trains on a bounded sample of (``text``, ``label``), whole texts.

    The tasks count stems and cast votes; only the votes are gathered. A sample
    without any toxic document gives a model that scores nearly 0 everywhere,
    one without rows a model that scores 0.5.
    """
    sample = stored(sample.select("text", "label"), "toxicity_sample")
    stems = _find_stems(sample, voters)

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, by = _votes(batch["text"], stems)
            cuts = np.searchsorted(rows, np.arange(1, batch.num_rows))
            yield pa.record_batch([batch["label"], pa.array(np.split(by, cuts), pa.list_(pa.int64()))],
                                  names=["label", "votes"])

    table = sample.mapInArrow(cast, "label double, votes array<long>").groupBy("label", "votes").agg(
        F.count("*").alias("docs")).orderBy("label", "votes").toArrow()
    docs = np.array(table["docs"].to_pylist(), dtype=float)
    labels, given = np.array(table["label"].to_pylist(), dtype=float), table["votes"].to_pylist()
    votes = np.zeros((len(labels), len(stems) + len(SHOUTS)), dtype=np.float32)
    for i, own in enumerate(given):
        votes[i, own] = 1
    if not len(labels):
        return ToxicityModel(stems, np.zeros(votes.shape[1]), 0.0, np.full(votes.shape[1], 0.5))
    posterior, accuracies = _label_model(votes, labels, docs)
    return ToxicityModel(stems, *_linear(votes, posterior, docs), accuracies)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The toxicity of every whole text: ``doc_id``, ``score`` (0 to 1), ``votes``.

    ``votes`` is the number of lexicon and pattern voters that fired. A null or
    empty text has no votes and the score of such a document.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            at, by = _votes(batch["text"], model.stems)
            logit = model.bias + np.bincount(at, model.weights[by], batch.num_rows)
            yield pa.record_batch([
                batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))), pa.float64()),
                pa.array(np.bincount(at, minlength=batch.num_rows), pa.int64())], names=["doc_id", "score", "votes"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scores, f"doc_id {kind}, score double, votes long")
