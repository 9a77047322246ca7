"""Token alignment against a plain count over all documents, on texts made up for these tests."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickweave.llm import alignment

TEXTS = [None, "", " ", "\n\t ", "  two  blanks  ", "a▁b", "é́ 漢字 🙂 x", "word " * 40, "x\u0000y <|endoftext|> <s>", "Line one.\nLine two, \n  done!\n",
         "tokenisation of unusual wordings", "tokenisation of wordings", "a" * 500, "12345 and 67,890.5", " x"]


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    return (alignment.load_byte_tokens(os.path.join(folder, "byte_bpe_50k.json")),
            alignment.load_piece_tokens(os.path.join(folder, "piece_bpe_32k.model")))


def _plain(texts, sides):
    """The same figures, text by text, with dictionaries."""
    byte_level = Tokenizer.from_str(sides[0].definition)
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_proto=sides[1].definition)
    found, counts = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(s.content[i] for i in ids) != whole for s, ids in zip(sides, (a, b))):
            found.append([])
            continue
        ends = [np.cumsum([len(s.content[i]) for i in ids]) for s, ids in zip(sides, (a, b))]
        groups = defaultdict(lambda: ([], []))
        common = sorted(set(ends[0]) & set(ends[1]))
        for side, ids in enumerate((a, b)):
            for i, end in zip(ids, ends[side]):
                groups[min(c for c in common if c >= end)][side].append(i)
        found.append([groups[c] for c in common])
        counts.update({(x, y) for left, right in found[-1] for x in left for y in right})
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for own in found:
        links = [(x, y) for left, right in own for x in left for y in right]
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in own)
        yield (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(links),
               sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest() if own else "")


@pytest.mark.parametrize("fan_in, block", [(256, 1 << 23), (2, 64)])
def test_alignment_matches_plain_count(spark, sides, fan_in, block):
    texts = TEXTS + TEXTS[4:]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs.repartition(5), *sides, block_bytes=block, fan_in=fan_in).collect()}
    assert [got[i] for i in range(len(texts))] == list(_plain(texts, sides))


def test_no_documents(spark, sides):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *sides).count() == 0


def test_runs_are_merged_in_order():
    runs = [alignment._packed([np.array(a, np.int32), np.array(b, np.int32), np.array(n, np.int64)])
            for a, b, n in [([1, 1, 5], [2, 3, 1], [1, 1, 4]), ([1, 7], [3, 9], [2, 1]), ([], [], [])]]
    merged = [np.concatenate(c).tolist() for c in zip(*alignment._unpacked(alignment.merge_runs(runs)))]
    assert merged == [[1, 1, 5, 7], [2, 3, 1, 9], [1, 3, 4, 1], [0, 1, 1, 1]]
