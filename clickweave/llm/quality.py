"""Document quality by multiple-instance learning over a document's passages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.memory import tidy
from clickweave.llm.texthash import lower_ascii, mix, small_batches, span_hashes, text_buffer, word_bounds

PASSAGE_WORDS = 64
HIDDEN = 16
_KINDS = [  # classes of bytes whose shares describe a passage's surface
    range(65, 91), range(97, 123), range(48, 58), b" ", b"\n\t\r\v\f", b".,;:", b"'\"()-", b"!?", b"|/\\_=<>[]{}",
    b"#$%&*+@^~`", range(128, 256)]
_KIND = np.full(256, len(_KINDS), dtype=np.uint8)
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _i
N_FEATURES = len(_KINDS) + 7

BATCH_BYTES = 1 << 20  # of text, whose features take about 34 bytes each while they are found


@dataclass(frozen=True)
class QualityModel:
    """Standardisation of the passage features and the network's weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def _seen_before(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether a key already occurred earlier in the same row."""
    joint = mix(keys + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    seen = np.ones(len(keys), dtype=bool)
    seen[np.unique(joint, return_index=True)[1]] = False
    return seen


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of 64 words, and the passages before each row."""
    raw, offsets = text_buffer(texts)
    starts, ends, first = word_bounds(raw, offsets)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(starts)) - first[row]
    heads = np.flatnonzero(place % PASSAGE_WORDS == 0)
    bounds = np.searchsorted(row[heads], np.arange(len(counts) + 1))
    if not len(heads):
        return np.zeros((0, N_FEATURES), dtype=np.float32), bounds
    length = (ends - starts).astype(np.float64)
    words = np.add.reduceat(np.ones(len(starts)), heads)
    # From each passage's first byte to the next one's; the text before a row's first word is left out.
    until = np.append(starts[heads][1:], len(raw))
    until = np.minimum(until, offsets[row[heads] + 1])
    kinds, size = _KIND[raw], np.maximum(until - starts[heads], 1)
    passage = np.repeat(np.arange(len(heads)), size)
    at = np.arange(len(passage)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(starts[heads], size)
    table = np.bincount(passage * (len(_KINDS) + 1) + kinds[at], minlength=len(heads) * (len(_KINDS) + 1))
    shares = table.reshape(len(heads), -1)[:, :-1] / size[:, None]
    keys = span_hashes(lower_ascii(raw), starts, ends)
    same = np.zeros(len(keys), dtype=bool)
    same[1:] = (keys[1:] == keys[:-1]) & (row[1:] == row[:-1])
    three = keys.copy()
    three[2:] = mix(mix(keys[:-2] + np.uint64(1)) + keys[1:-1]) + keys[2:]
    again = _seen_before(three, row) & (place >= 2)
    mean = lambda x: np.add.reduceat(x.astype(np.float64), heads) / words
    return np.column_stack([
        np.sqrt(shares), mean(length) / 10, mean(length <= 2), mean(length >= 16), mean(_seen_before(keys, row)),
        mean(same), mean(again), np.log(words)]).astype(np.float32), bounds


def _forward(x: np.ndarray, bounds: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Passage encodings, gated attention within each document, and the logits."""
    counts = np.diff(bounds)
    doc = np.repeat(np.arange(len(counts)), counts)
    h = np.tanh(x @ w["enc"] + w["enc0"])
    t, g = np.tanh(h @ w["att"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    e = np.exp(np.clip((t * g) @ w["pick"], -30, 30))
    total = np.bincount(doc, e, len(counts))
    a = e / total[doc]
    pooled = np.zeros((len(counts), h.shape[1]))
    full = counts > 0
    if full.any():
        pooled[full] = np.add.reduceat(a[:, None] * h, bounds[:-1][full])
    return {"doc": doc, "h": h, "t": t, "g": g, "a": a, "pooled": pooled, "logit": pooled @ w["out"] + w["out0"]}


def _gradients(x: np.ndarray, y: np.ndarray, bounds: np.ndarray, w: dict[str, np.ndarray],
               importance: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weighted log loss by hand-written back-propagation."""
    f = _forward(x, bounds, w)
    d = importance * (1 / (1 + np.exp(-f["logit"])) - y)
    d_pooled = np.outer(d, w["out"])[f["doc"]]
    d_a = (d_pooled * f["h"]).sum(axis=1)
    d_s = f["a"] * (d_a - np.bincount(f["doc"], f["a"] * d_a, len(y))[f["doc"]])
    d_tg = np.outer(d_s, w["pick"])
    d_t, d_g = d_tg * f["g"] * (1 - f["t"] ** 2), d_tg * f["t"] * f["g"] * (1 - f["g"])
    d_h = (f["a"][:, None] * d_pooled + d_t @ w["att"].T + d_g @ w["gate"].T) * (1 - f["h"] ** 2)
    return {"enc": x.T @ d_h, "enc0": d_h.sum(axis=0), "att": f["h"].T @ d_t, "gate": f["h"].T @ d_g,
            "pick": (f["t"] * f["g"]).T @ d_s, "out": f["pooled"].T @ d, "out0": d.sum()}


def fit_quality(sample: DataFrame, steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Trains on a bounded sample of (``text``, ``label``), whole texts.

    The tasks turn the texts into passage features; only those are gathered.
    A sample without rows gives a model that scores every text 0.5.
    """
    @tidy
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, limit=BATCH_BYTES):
            found, bounds = passage_features(batch["text"])
            yield pa.record_batch([
                batch["label"], pa.array([found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                names=["label", "passages"])

    rows = sample.select("text", "label").mapInArrow(features, "label double, passages binary").orderBy(
        "passages", "label").toArrow()
    y = np.array(rows["label"].to_pylist(), dtype=float)
    bags = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for b in rows["passages"].to_pylist()]
    bounds = np.concatenate(([0], np.cumsum([len(b) for b in bags]))).astype(int)
    x = np.vstack([np.zeros((0, N_FEATURES), np.float32), *bags]).astype(float)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(N_FEATURES), np.ones(N_FEATURES))
    x = np.clip((x - mean) / scale, -8, 8)
    rng = np.random.default_rng(7)
    shape = {"enc": (N_FEATURES, HIDDEN), "enc0": HIDDEN, "att": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
             "pick": HIDDEN, "out": HIDDEN, "out0": ()}
    w = {k: rng.normal(0, 0.3, s) if k not in ("enc0", "out0") else np.zeros(s) for k, s in shape.items()}
    if len(y):
        importance = np.full(len(y), 1 / len(y))
        m, v = ({k: np.zeros(s) for k, s in shape.items()} for _ in range(2))
        for step in range(1, steps + 1):
            for k, g in _gradients(x, y, bounds, w, importance).items():
                g = g + decay * w[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                w[k] = w[k] - rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
    else:
        w["out"] = np.zeros(HIDDEN)
    return QualityModel(mean, scale, w)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The quality of every whole text: ``doc_id``, ``score``, ``passages``, ``top_passage``, ``top_weight``.

    ``score`` is the modelled probability of label 1. ``top_passage`` is the
    passage (from 0) to which the network pays most attention and
    ``top_weight`` its share of it. A null, empty or blank text has no
    passages; its score is that of an empty representation and the last two
    columns are null.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    @tidy
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, limit=BATCH_BYTES):
            x, bounds = passage_features(batch["text"])
            f = _forward(np.clip((x - model.mean) / model.scale, -8, 8), bounds, model.weights)
            parts = [f["a"][a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([
                batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(f["logit"], -30, 30))), pa.float64()),
                pa.array(np.diff(bounds), pa.int64()),
                pa.array([int(p.argmax()) if len(p) else None for p in parts], pa.int64()),
                pa.array([float(p.max()) if len(p) else None for p in parts], pa.float64())],
                names=["doc_id", "score", "passages", "top_passage", "top_weight"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scores, f"doc_id {kind}, score double, passages long, top_passage long, top_weight double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``least``.

    Null and empty texts are judged by the score of an empty representation.
    """
    @tidy
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, BATCH_BYTES):
            x, bounds = passage_features(batch[text_col])
            logit = _forward(np.clip((x - model.mean) / model.scale, -8, 8), bounds, model.weights)["logit"]
            yield batch.filter(pa.array(logit >= np.log(least / (1 - least))))

    return docs.mapInArrow(keep, docs.schema)
