"""Deduplication, joins, mixing and search, each against a plain rule over small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickweave.llm import exact_dedup, jaccard_join, mixing, topk

DOCS = "doc_id long, text string, source string, keep_id string, edge long, prefix string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [None, "", " \t\n", "a", "a b", "A  b", "a b", "Straße", "x" * 5000, "one two three", "One two\nthree"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([30, 80, 200]))
        rows += [" ".join(base), "  ".join(base)]
        for changes in (1, 1, 2, 4):
            near = list(base)
            for _ in range(changes):
                near[rng.randrange(len(near))] = rng.choice(words)
            rows.append(" ".join(near))
    for n in (8, 11):  # the longer text has all shingles of the shorter: 4 of 5 in fives, 9 of 10 in threes
        base = [f"edge{n}x{i}" for i in range(n + 1)]
        rows += [" ".join(base[:n]), " ".join(base)]
    rows = [(i, t, rng.choice(["web", "web", "web", "books", None]), "x", 7, "p") for i, t in enumerate(rows)]
    return spark.createDataFrame(rows + [rows[3], rows[0]], DOCS).repartition(5)


def test_exact_duplicates_follow_the_rule(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append(r)
    expected = Counter()
    for text, rows in groups.items():
        best = min(rows, key=lambda r: (-len(r.text or ""), r.doc_id))
        for r in rows:
            expected[r.doc_id, best.doc_id, len(rows), hashlib.sha256(text.encode()).hexdigest()] += 1
    found = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sorted(r.doc_id for r in found if r.kept) == sorted({k[1] for k in expected})
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({k[1] for k in expected})


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(docs, width, percent):
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.similar_documents(docs, width=width, percent=percent).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_groups_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(11)
    base = [f"w{i}" for i in range(1000)]
    texts = [base]
    for edits in [6] * 25 + [30] * 25:  # close enough to the base to link, and too far
        texts.append(list(base))
        for _ in range(edits):
            texts[-1][rng.randrange(1000)] = f"x{rng.random()}"
    texts += [base[:600] + [f"y{i}x{k}" for k in range(400)] for i in range(25)]  # one passage, else different
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    compared, stored = [], jaccard_join.stored

    def counted(df, name):
        table = stored(df, name)
        if name == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "stored", counted)
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs, width=5, percent=80).collect()}
    assert found == {i: 0 if i <= 25 else i for i in range(len(texts))}
    assert sum(compared[1:]) < len(texts), compared  # the first step takes one pivot for each key


def test_only_compared_texts_are_moved(spark):
    docs = spark.range(3000).selectExpr("if(id = 0, null, id) as doc_id", "'text' as text")
    ids = spark.range(7, 5000, 100).selectExpr("id as doc_id")
    marked = jaccard_join._marked(docs.union(docs.where("doc_id = 7")), ids)
    assert "hashpartitioning(doc_id" not in marked._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in marked.collect()) == [7, *range(7, 3000, 100)]


@pytest.mark.parametrize("percent", [30, 50, 66, 80, 90])
def test_linked_sets_share_a_fragment(percent):
    rng = np.random.default_rng(percent)
    for large in range(2, 60):
        grams = np.sort(rng.integers(0, 2**64, large, dtype=np.uint64))
        for small in range(-(-large * percent // 100), large):
            part = np.sort(rng.choice(grams, small, replace=False))
            keys = [jaccard_join._segment_keys(x, percent) for x in (part, grams)]
            assert np.intersect1d(*keys).size, (small, large)


def test_mixture_keeps_every_source_within_a_block(spark, docs):
    weights = spark.createDataFrame([("web", 5), ("books", 3), ("", 2), ("absent", 0)], "source string, weight long")
    slots = {r.slot: r.source for r in mixing.slot_cycle(weights).collect()}
    assert sorted(slots) == list(range(10))
    for source, weight in (("web", 5), ("books", 3), ("", 2)):
        for t in range(11):
            assert abs(sum(slots[i] == source for i in range(t)) - t * weight / 10) < 1
    mixed = mixing.mix_sources(docs, weights, block_chars=500, carry=docs.columns).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(r.doc_id for r in docs.collect())
    assert all(r.release <= r.slot < r.deadline for r in mixed)


def test_encoded_documents_have_their_place_in_the_mixture(spark, docs):
    place = lambda r: (r.slot, r.source, r.start, r.doc_id)
    expected = sorted(map(place, mixing.mix_sources(docs, mixing.target_weights(docs)).collect()))
    assert list(map(place, corpus_pipeline.encoded(spark, docs, "").collect())) == expected


def test_top_k_matches_all_products(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0]) for i in range(300, 420)]  # many equal scores
    rows += [(500, None), (501, [1.0, None]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (504, [2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    vectors = topk.whole_vectors(table)
    whole = {r.vec_id: r.v for r in vectors.collect()}
    assert set(whole) == {*range(420), 504}
    found = {}
    for r in topk.top_k(vectors, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    assert found == {q: sorted(((i, dot(whole[q], v)) for i, v in whole.items() if i != q),
                               key=lambda x: (-x[1], x[0]))[:7] for q in whole if q % 20 == 0}


def test_rows_without_an_id_stay(spark):
    rows = [(None, "a b"), (None, "a  b"), (None, "c d"), (1, "a b"), (2, "c d"), (3, "e f"), (3, "e f")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = exact_dedup.drop_duplicates(table)
    assert sorted(map(tuple, left.collect()), key=str) == [(3, "e f"), (None, "a  b"), (None, "c d")]
    assert sorted(map(tuple, corpus_pipeline.distinct_content(spark, left, "").collect()), key=str) == [
        (3, "e f"), (None, "a  b"), (None, "c d")]


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert jaccard_join.similar_documents(none).count() == 0
    assert mixing.mix_sources(none, mixing.target_weights(none)).count() == 0
    vectors = topk.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert topk.top_k(vectors, F.col("vec_id") % 20 == 0).count() == 0
