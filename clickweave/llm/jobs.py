"""The named jobs over a folder of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each takes a session and the folder and returns the whole result for the
whole table.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clickweave.llm import (
    alignment, byte_pairs, exact_dedup, jaccard_join, language, mixing, pieces, quality, secrets, topk, toxicity, urls)
from clickweave.llm.labelled import fold, labelled_sample

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENS = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the folder's Parquet tables."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model_path() -> str:
    """The default vocabulary of pieces."""
    return tokenizer_path(PIECE_MODEL)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids and the four best segmentations of every text, and a digest of the text decoded from them."""
    return encoded_and_checked(table(spark, root, "documents"), piece_model_path())


def encoded_and_checked(docs: DataFrame, model_path: str, nbest: int = 4, carry: tuple[str, ...] = ()) -> DataFrame:
    """Encodes all documents, decodes the ids again and keeps the digest of what comes out.

    Returns ``doc_id``, ``n_pieces``, ``ids``, ``nbest``, ``decoded_sha256`` and the columns in
    ``carry``. A null text has nulls but for its id and those columns.
    """
    model = pieces.load_pieces(model_path)
    encoded = pieces.decode(pieces.encode(docs, model, nbest, carry=carry), model)
    return encoded.select("doc_id", F.array_size("ids").alias("n_pieces"), "ids", "nbest",
                          F.sha2("text", 256).alias("decoded_sha256"), *carry)


@F.arrow_udf(T.StringType())
def ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids, written as little-endian 32-bit numbers."""
    return pa.array([hashlib.sha256(own.values.to_numpy().astype(np.dtype("<u4")).tobytes()).hexdigest() for own in ids],
                    pa.string())


def byte_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every text as byte-level tokens for many languages: how many, and digests of the ids and of the bytes behind them."""
    vocabulary = byte_pairs.load_ranks(tokenizer_path(BYTE_RANKS))
    encoded = byte_pairs.encode(table(spark, root, "documents"), vocabulary)
    return byte_pairs.decode(encoded.withColumn("ids_sha256", ids_digest("ids")), vocabulary).select(
        "doc_id", F.array_size("ids").cast("long").alias("n_tokens"), "ids_sha256",
        F.sha2("content", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every text, weighed by all texts."""
    return alignment.align_tokenizers(
        table(spark, root, "documents"), alignment.load_byte_tokens(tokenizer_path(BYTE_TOKENS)),
        alignment.load_piece_tokens(piece_model_path()))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one stays among those of the same text."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """A place for every document in a mixture that lifts small sources over their share."""
    docs = table(spark, root, "documents")
    return mixing.mix_sources(docs, mixing.target_weights(docs))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest for the three base kinds, and all spans as text."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    kinds = [r.kind for r in secrets.BASE_RULES]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, kinds), F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those whose language is known."""
    docs = table(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit_languages(docs, ~held_out)
    return language.predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree to at least 90 percent."""
    return jaccard_join.similar_documents(table(spark, root, "documents"), width=3, percent=90)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, the 20 others of the highest inner product."""
    return topk.top_k(topk.whole_vectors(table(spark, root, "embeddings")), F.col("vec_id") % 20 == 0, 20)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every page's URL: that of a rule, or of models learnt from the URLs that rules judge."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return urls.judge_urls(pages, urls.fit_urls(urls.apply_rules(pages)))


def document_toxicity(spark: SparkSession, root: str, sample_rows: int = 8000) -> DataFrame:
    """The toxicity of every document, learnt from about ``sample_rows`` labelled ones outside a held-out fifth."""
    docs = table(spark, root, "documents")
    sample = labelled_sample(docs, table(spark, root, "labels"), "toxic", fold("id", 5) == 0, sample_rows)
    return _predicted(toxicity.score_toxicity(docs, toxicity.fit_toxicity(sample)), fold("doc_id", 5) == 0)


def document_quality(spark: SparkSession, root: str, sample_rows: int = 6000) -> DataFrame:
    """The quality of every document, learnt from about ``sample_rows`` labelled ones outside a held-out third."""
    docs = table(spark, root, "documents")
    return _predicted(quality.score_quality(docs, quality_model(docs, table(spark, root, "labels"), sample_rows)),
                      fold("doc_id", 3) == 1)


def quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> quality.QualityModel:
    """The model behind :func:`document_quality`."""
    return quality.fit_quality(labelled_sample(docs, labels, "quality", fold("id", 3) == 1, sample_rows))


def _predicted(scored: DataFrame, held_out) -> DataFrame:
    """Adds which rows were held out, and the label that the score speaks for."""
    rest = [c for c in scored.columns if c not in ("doc_id", "score")]
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), *rest)
