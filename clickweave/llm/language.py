"""The language of a text: the nearest of several n-gram centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from clickweave.llm.texthash import LETTER, small_batches, text_buffer

DIMS = 2048
UNKNOWN = "und"
_CLEAN = np.where(LETTER, np.arange(256), 32).astype(np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``idf`` per dimension; for each centroid its direction, language and the
    least similarity at which a text still counts as that language."""

    idf: np.ndarray
    centroids: np.ndarray
    langs: list[str]
    floor: np.ndarray


def _counts(texts: pa.Array) -> np.ndarray:
    """Hashed counts of the byte trigrams of each row; runs of other characters than letters are blanks."""
    raw, offsets = text_buffer(texts)
    clean = _CLEAN[raw].astype(np.uint32)
    out = np.zeros((len(texts), DIMS), dtype=np.float32)
    if len(clean) < 3:
        return out
    grams = (clean[:-2] << np.uint32(16)) | (clean[1:-1] << np.uint32(8)) | clean[2:]
    where = (grams * np.uint32(2654435761)) >> np.uint32(21)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b - a > 2:
            out[i] = np.bincount(where[a: b - 2], minlength=DIMS)
    out[:, (0x202020 * 2654435761 % 2**32) >> 21] = 0
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(_counts(texts)) * idf)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, found = 0, np.zeros(DIMS, dtype=np.int64)
    for batch in small_batches(batches):
        docs += batch.num_rows
        found += (_counts(batch["text"]) > 0).sum(axis=0)
    yield pa.record_batch([pa.array(np.arange(-1, DIMS), pa.int32()), pa.array(np.append(docs, found), pa.int64())],
                          names=["dim", "docs"])


def _clusters(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Directions of up to ``k`` clusters by cosine; the first centres are far from each other."""
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        near = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[near == i].mean(axis=0) if (near == i).any() else centres[i]
                                  for i in range(len(centres))]))
    return centres


def fit_languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", clusters: int = 4, sample_rows: int = 4000, reject_share: float = 0.005) -> LanguageModel:
    """Learns the centroids from the rows for which ``learn`` holds and ``lang`` is known.

    Document frequencies are counted over all those rows. The centroids are
    clustered from about ``sample_rows`` of them, taken by a hash of the id
    and, as far as they go, in equal numbers per language. ``reject_share`` of
    the sample lies farther from its centroids than the distance from which
    texts are rejected.
    """
    rows = docs.where(learn & F.col(lang_col).isNotNull()).select(
        F.xxhash64(id_col).alias("place"), F.coalesce(F.lower(text_col), F.lit("")).alias("text"),
        F.col(lang_col).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    df = np.zeros(DIMS + 1)
    for r in rows.select("text").mapInArrow(_document_frequency, "dim int, docs long").groupBy("dim").agg(
            F.sum("docs").alias("docs")).collect():
        df[r["dim"] + 1] = r["docs"]
    idf = np.log((1 + df[0]) / (1 + df[1:])).astype(np.float32) + 0.1
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, sample_rows / max(1, len(sizes)) / n).otherwise(share)
    picked = rows.where(F.pmod("place", F.lit(1 << 30)) < share * (1 << 30)).select("text", "lang")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = _vectors(batch["text"], idf).astype(np.float16)
            yield pa.record_batch([batch["lang"], pa.array([v.tobytes() for v in found], pa.binary())],
                                  names=["lang", "vector"])

    sample = picked.mapInArrow(vectors, "lang string, vector binary").toArrow()
    langs = np.array(sample["lang"].to_pylist(), dtype=object)
    matrix = np.array([np.frombuffer(v, np.float16) for v in sample["vector"].to_pylist()],
                      dtype=np.float32).reshape(-1, DIMS)
    centroids, names, floor = [np.zeros((0, DIMS), np.float32)], [], []
    for lang in sorted(set(langs)):
        own = matrix[langs == lang]
        own = own[own.any(axis=1)]
        if len(own):
            found = _clusters(own, clusters)
            centroids.append(found)
            names += [lang] * len(found)
            floor += [float(np.quantile((own @ found.T).max(axis=1), reject_share))] * len(found)
    return LanguageModel(idf, np.vstack(centroids).astype(np.float32), names, np.array(floor))


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred``, ``score``, ``rejected``.

    ``score`` is the cosine between the text's TF-IDF vector and the nearest
    centroid, 0 to 1. ``rejected`` marks texts that lie farther from it than
    nearly all texts of that language do: their language is a guess. A null
    text, or one without any letter, is ``und`` with score 0 and rejected, as
    is every text if the model has no centroid.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.lower(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            known = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(model.langs)
            lang = np.full(batch.num_rows, UNKNOWN, dtype=object)
            score, far = np.zeros(batch.num_rows), np.ones(batch.num_rows, dtype=bool)
            if known.any():
                near = _vectors(batch["text"], model.idf) @ model.centroids.T
                best = near.argmax(axis=1)
                top = near[np.arange(len(best)), best]
                lang = np.where(known, np.array(model.langs, dtype=object)[best], UNKNOWN)
                score = np.where(known, np.clip(top, 0, 1), 0).astype(float)
                far = ~known | (top < model.floor[best])
            yield pa.record_batch([batch["doc_id"], pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                   pa.array(far, pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(nearest, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
