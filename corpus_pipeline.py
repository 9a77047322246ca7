"""Documents made ready for training: filtered, deduplicated, mixed and encoded.

Each stage takes (spark, docs, folder) and returns a table, which is written and
read again as the next stage's documents. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickweave.llm import exact_dedup, jaccard_join, jobs, mixing, quality
from clickweave.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects. It learns from the folder's ``labels``."""
    return quality.keep_good(docs, jobs.quality_model(docs, jobs.table(spark, folder, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text, whatever its white space."""
    return exact_dedup.drop_duplicates(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: five-word shingles that agree to 80 percent.

    Groups are named by ids, so rows without an id all stay.
    """
    first = jaccard_join.similar_documents(docs, width=5, percent=80).where("doc_id = component_id")
    kept = docs.join(first.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return kept.union(docs.where("doc_id is null"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts all documents into the order of the mixture; the files written from it follow that order."""
    return _in_mixture(docs).select("row.*")


def _in_mixture(docs: DataFrame) -> DataFrame:
    return mixing.in_mixture_order(mixing.mix_sources(docs, mixing.target_weights(docs), carry=docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as piece ids, checked by decoding them again, in the order of the mixture.

    A table read from several files has no order of its own, so each row also
    has its place: ``source``, ``slot`` and ``start``. They depend only on which
    documents there are, not on the order in which they come.
    """
    placed = _in_mixture(docs).select("doc_id", "row.text", "source", "slot", "start")
    return jobs.encoded_and_checked(placed, jobs.piece_model_path(), carry=("source", "slot", "start"))


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_content),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each stage's table written before the next begins."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
