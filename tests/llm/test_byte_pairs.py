"""Byte-level tokens against a library that encodes the same vocabulary, on texts made up for these tests."""

import os
import random

import pytest
import tiktoken

from clickweave.llm import byte_pairs as bp

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TEXTS = [None, "", " ", "\n\t ", "  two  blanks  ", "it's we'll they'RE 'tis", "▁ é́ 漢字漢字漢字漢字漢字漢字漢字 🙂 ½²", "a" * 3000,
         "x\u0000y <|endoftext|>", "1234567 12 a1b2", "long " * 9, "e" + "　 \r\n" * 3 + "end \n"]


@pytest.fixture(scope="module")
def vocabulary():
    return bp.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}).encode_ordinary


def test_merges_match_the_library(vocabulary, library):
    rng, merge = random.Random(3), bp._Merger(vocabulary.ranks)
    words = ["".join(rng.choices("abdeinrst", k=rng.randint(2, 16))).encode() for _ in range(3000)]
    words = [w for w in words if w not in vocabulary.ranks]
    expected = [library(w.decode()) for w in words]
    assert merge(words) == expected
    assert [list(bp.merge_bytes(w, vocabulary.ranks)) for w in words] == expected
    long = "".join(rng.choices("abdeinrst", k=20000))
    assert list(bp.merge_bytes(long.encode(), vocabulary.ranks)) == library(long)


def test_texts_come_back(spark, vocabulary, library):
    rows = [(i, t, [0]) for i, t in enumerate(TEXTS + TEXTS[-2:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    got = bp.decode(bp.encode(docs, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id, r.ids, bytes(r.content)) for r in got) == [
        (i, library(t or ""), (t or "").encode()) for i, t, _ in rows]
    assert bp.encode(docs.limit(0), vocabulary).count() == 0


def test_long_texts_are_cut_between_words(library):
    text = "word, word  next\n line" * 50 + "   " + "x" * 300 + " end"
    parts = list(bp.slices(text, 40))
    assert len(parts) > 20 and "".join(parts) == text
    assert [i for p in parts for i in library(p)] == library(text)
