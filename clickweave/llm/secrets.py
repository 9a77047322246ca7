"""Secrets in texts, found through a trigram index so that most texts meet no regular expression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op, _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.texthash import lower_ascii, small_batches, text_buffer

MOST_WORDS = 32


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of ``group`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}", 0, 24),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]{3,}@[A-Za-z0-9]"),
)


def _grams(word: str) -> frozenset[int]:
    """The byte trigrams of a word, letters in lower case."""
    data = lower_ascii(np.frombuffer(word.encode(), np.uint8)).tolist()
    return frozenset(a << 16 | b << 8 | c for a, b, c in zip(data, data[1:], data[2:]))


def _words(item) -> list[str] | None:
    """The few texts that a part of a pattern can match, or None if they are many."""
    kind, value = item
    if kind is op.LITERAL:
        return [chr(value)]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 4:
        return [chr(v) for _, v in value]
    if kind is op.SUBPATTERN:
        return _joined(value[3])
    if kind is op.BRANCH:
        parts = [_joined(p) for p in value[1]]
        return None if None in parts else sum(parts, [])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 4:
        inner = _joined(value[2])
        if inner is not None:
            found = ["".join(x) for n in range(value[0], value[1] + 1) for x in product(inner, repeat=n)]
            return found if len(found) <= MOST_WORDS else None
    return [""] if kind is op.AT else None


def _joined(parts) -> list[str] | None:
    out = [""]
    for item in parts:
        more = _words(item)
        if more is None or len(out) * len(more) > MOST_WORDS:
            return None
        out = [a + b for a in out for b in more]
    return out


def trigram_query(pattern: str) -> list[list[frozenset[int]]]:
    """What a text must hold to match: one of the trigram sets of every group.

    The groups are joined by AND, the sets of a group by OR, and the trigrams of
    a set by AND. No group at all means that the pattern has no mandatory
    trigram, so every text has to be scanned. Letters count in either case.
    """
    groups = []

    def close(words: list[str]) -> None:
        found = [_grams(w) for w in words]
        if all(found):
            groups.append(found)

    def walk(parts) -> None:
        words = [""]
        for item in parts:
            more = _words(item)
            if more is not None and len(words) * len(more) <= MOST_WORDS:
                words = [a + b for a in words for b in more]
                continue
            close(words)
            words = more or [""]
            if more is None:
                kind, value = item
                if kind is op.SUBPATTERN:
                    walk(value[3])
                elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                    walk(value[2])
        close(words)

    walk(_parser.parse(pattern))
    return groups


class _Index:
    """Postings of one block of texts: for each trigram that a rule asks for, the rows that hold it."""

    def __init__(self, texts: pa.Array, wanted: np.ndarray, table: np.ndarray):
        raw, offsets = text_buffer(texts)
        raw = lower_ascii(raw).astype(np.uint32)
        grams = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
        at = np.flatnonzero(table[grams])
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + 3 <= offsets[row + 1]
        keys = np.unique(np.searchsorted(wanted, grams[at[inside]]) * len(texts) + row[inside])
        cuts = np.searchsorted(keys, np.arange(len(wanted) + 1) * len(texts))
        self.rows = len(texts)
        self.postings = {int(g): keys[a:b] % len(texts) for g, a, b in zip(wanted, cuts[:-1], cuts[1:])}

    def candidates(self, query: list[list[frozenset[int]]]) -> np.ndarray:
        found = np.arange(self.rows)
        for group in query:
            either = []
            for grams in group:
                own = found
                for gram in grams:
                    own = np.intersect1d(own, self.postings[gram], assume_unique=True)
                either.append(own)
            found = np.unique(np.concatenate(either))
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every match of every rule in each whole text: ``doc_id`` and ``spans``.

    ``spans`` lists (``kind``, ``start``, ``end``) by start and then in the order
    of the rules; positions count characters and ``end`` is exclusive. Matches
    of one rule are the leftmost ones and don't overlap; those of different
    rules may. A match whose group is shorter than the rule asks for is dropped,
    and the search goes on behind it. Null and empty texts have no spans.

    Each task indexes its texts block by block: it keeps postings of the
    trigrams that the rules' queries name, intersects them, and runs a rule's
    expression over the candidate rows only. Rules without mandatory trigrams
    scan every row. No text leaves the task that read it.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = np.array(sorted({g for q in queries for group in q for grams in group for g in grams}), dtype=np.int64)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << 24, dtype=bool)
        table[wanted] = True
        patterns = [re.compile(r.pattern) for r in rules]
        for batch in small_batches(batches):
            index, texts = _Index(batch["text"], wanted, table), batch["text"]
            read = {}
            spans: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            for n, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                for i in index.candidates(query).tolist():
                    if i not in read:
                        read[i] = texts[i].as_py() or ""
                    spans[i] += [(m.start(), n, m.end()) for m in pattern.finditer(read[i])
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            yield pa.record_batch([batch["doc_id"], pa.array(
                [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(own)] for own in spans],
                pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "spans"])

    return rows.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind string, start long, end long>>")


def mask_secrets(text: str, spans: list, mark: str = "[secret]") -> str:
    """The text with every span of :func:`find_secrets` replaced; spans that overlap become one mark."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at: span["start"]], mark]
        at = max(at, span["end"])
    return "".join(out) + text[at:]
