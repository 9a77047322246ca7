"""The jobs over a folder of tables, on small tables made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickweave.llm import jobs

WORDS = {"aa": ["lomo", "pilu", "taro", "mina", "sola", "vemu"], "bb": ["zhrek", "vrchni", "krtek", "strch", "hlad", "mrkev"]}
# Credentials made up for this test.
SECRETS = ["", "Secret = abcdef123", "token:abc", "AKIA" + "B" * 20 + " and AKIASHORT", "key 0123456789abcdef0123456789", "ſecret=abcdef",
           "passwd='" + "e" * 24 + "' API-KEY=x12345"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """600 documents: shouted ones are of low quality, those with 'grumblefoo' are toxic, some are copies."""
    rng, docs, labels = random.Random(12), [], []
    for i in range(600):
        lang = rng.choice(["aa", "bb"])
        words, low, toxic = rng.choices(WORDS[lang], k=rng.randint(20, 150)), rng.random() < 0.3, rng.random() < 0.3
        words += [f"n{i}x{k}" for k in range(20)] + ["grumblefoo"] * toxic
        text = " ".join(words)
        text, lang = docs[-1][1:3] if i % 20 == 19 else (text.upper().replace(" ", "!! ") if low else f"{text} {SECRETS[i % len(SECRETS)]}", lang)
        low, toxic = labels[-1][1:] if i % 20 == 19 else (int(not low), int(toxic))
        docs.append((i, text, lang, rng.choice(["web", "web", "books"]), len(text)))
        labels.append((i, low, toxic))
    docs += [(600, None, None, None, 0), (601, "", "aa", "web", 0), (602, " 12 ", None, "web", 4)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in jobs.table(spark, folder, "documents").collect()}


def _held_out(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_secret_columns(spark, folder, texts):
    base = {
        "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    got = {r.doc_id: r for r in jobs.secret_spans(spark, folder).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (rule, group, least)) in enumerate(base.items())
                 for m in re.finditer(rule, text or "") if len(m[group]) >= least]
        written = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        assert got[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest(), text
        assert [got[i][f"n_{kind}"] for kind in base] == [sum(s[3] == kind for s in spans) for kind in base]
        assert set(written.split(",")) <= set(got[i].spans.split(","))


def test_language_columns(spark, folder, texts):
    langs = {r.doc_id: r.lang for r in jobs.table(spark, folder, "documents").collect()}
    got = jobs.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: _held_out(i, 4) == 2 for i in texts}
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {600, 601, 602} and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.95 * len(held)


@pytest.mark.parametrize("job, label, folds, held", [
    (jobs.document_quality, "quality", 3, 1), (jobs.document_toxicity, "toxic", 5, 0)])
def test_classifier_columns(spark, folder, texts, job, label, folds, held):
    truth = {r.doc_id: r[label] for r in jobs.table(spark, folder, "labels").collect()}
    got = job(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: _held_out(i, folds) == held for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in unseen) >= 0.9 * len(unseen)


def test_encoded_columns(spark, folder, texts):
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert {r.doc_id: r.decoded_sha256 for r in jobs.byte_encoded_documents(spark, folder).collect()} == {
        i: digest(t) for i, t in texts.items()}
    pieces = {r.doc_id: (r.n_pieces, r.decoded_sha256) for r in jobs.encode_documents(spark, folder).collect()}
    assert pieces[600] == (None, None) and pieces[601][0] == 0
    assert all(pieces[i][1] == digest(t) for i, t in texts.items() if t)


def test_pipeline_keeps_good_documents_once(spark, folder, texts):
    truth = {r.doc_id: r.quality for r in jobs.table(spark, folder, "labels").collect()}
    out = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in out}
    assert len(kept) == len(out) and len({texts[i] for i in kept}) == len(kept)
    good = {i for i in truth if truth[i] and i % 20 < 18}
    assert len(good & kept) >= 0.95 * len(good) and sum(not truth.get(i, 1) for i in kept) <= 0.05 * len(kept)
    docs = jobs.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name


def test_jobs_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        jobs.table(spark, folder, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    for job in (jobs.encode_documents, jobs.byte_encoded_documents, jobs.aligned_tokens, jobs.exact_duplicates, jobs.mixed_sources,
                jobs.secret_spans, jobs.document_languages, jobs.similar_documents, jobs.judged_urls, jobs.document_toxicity,
                jobs.document_quality, corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
