"""Texts as byte-level BPE tokens, merged with a segment tree over byte positions, and back."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.texthash import small_batches

# How a text is split before merging: English clitics, words, numbers, other signs, white space.
SPLIT_PATTERN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CUT = regex.compile(r"\S(?= )")
_KEPT = 500_000  # words whose tokens a task remembers
_SLICE = 1 << 20
_NO_RANK = 1 << 29  # above every rank
_NONE = _NO_RANK << 32


@dataclass(frozen=True)
class ByteVocabulary:
    """The rank of every token's bytes, which is also its id, and how texts are split before merging."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN


def load_ranks(path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
    """Reads a rank file on the driver: one token a line, as base64 and rank. All 256 single bytes must be tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError(f"{path} lacks single bytes")
    return ByteVocabulary(ranks, pattern)


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The tokens of one word: again and again the adjacent pair of the lowest rank is merged, the leftmost first.

    A segment tree over the byte positions holds, at the position where a pair
    begins, its rank and that position in one number. Its root is the pair to merge next.
    A merge changes three leaves at most, each in logarithmic time, so a word of n
    bytes takes n log n steps.
    """
    if word in ranks:
        return (ranks[word],)
    n, get = len(word), ranks.get
    half = 1 << (n - 1).bit_length()
    after, before = [*range(1, n + 1), 0], list(range(-1, n))
    tree = [_NONE] * (2 * half)
    tree[half: half + n - 1] = [get(word[i: i + 2], _NO_RANK) << 32 | i for i in range(n - 1)]
    for k in range(half - 1, 0, -1):
        left, right = tree[2 * k], tree[2 * k + 1]
        tree[k] = left if left < right else right
    while tree[1] < _NONE:
        at = tree[1] & 0xFFFFFFFF
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        changed = [(gone, _NONE), (at, get(word[at: after[end]], _NO_RANK) << 32 | at)]
        if at:
            left = before[at]
            changed.append((left, get(word[left: end], _NO_RANK) << 32 | left))
        for k, least in changed:
            k += half
            while tree[k] != least:
                tree[k] = least
                if k == 1:
                    break
                other = tree[k ^ 1]
                if other < least:
                    least = other
                k >>= 1
    out, at = [], 0
    while at < n:
        out.append(ranks[word[at: after[at]]])
        at = after[at]
    return tuple(out)


class _Merger:
    """The same merges for many short words at once: one segment tree a word, all moved on by one merge at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        pairs = {ranks[token[:k]] * self.size + ranks[token[k:]]: rank for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours (-1: the end of a word)."""
        keys = np.where(right < 0, -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], _NO_RANK) if len(self.keys) else keys * 0 + _NO_RANK

    def __call__(self, words: list[bytes]) -> list[list[int]]:
        n, half = len(words), 1 << max(1, (max(map(len, words)) - 1).bit_length())
        raw = np.frombuffer(b"".join(w.ljust(half, b"\0") for w in words), np.uint8).reshape(n, half)
        token = np.full((n, half + 1), -1)
        token[:, :half] = np.where(np.arange(half) < np.array([[len(w)] for w in words]), self.single[raw], -1)
        after = np.tile(np.arange(1, half + 2), (n, 1))
        after[:, half - 1:] = half
        before = np.tile(np.arange(-1, half), (n, 1))
        tree = np.full((n, 2 * half), _NONE)
        where = np.arange(half)
        tree[:, half:] = self.pair_ranks(token[:, :half].ravel(), token[:, 1:].ravel()).reshape(n, half) << 32 | where
        for k in range(half - 1, 0, -1):
            tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
        live = np.flatnonzero(tree[:, 1] < _NONE)
        while len(live):
            at = tree[live, 1] & 0xFFFFFFFF
            token[live, at] = tree[live, 1] >> 32
            gone = after[live, at]
            end = after[live, at] = after[live, gone]
            before[live, end], token[live, gone] = at, -1
            left = np.maximum(before[live, at], 0)
            for k, other in ((gone, None), (at, end), (left, after[live, left])):
                rank = _NO_RANK if other is None else self.pair_ranks(token[live, k], token[live, other])
                tree[live, half + k] = rank << 32 | k
                k = (half + k) >> 1
                while k[0]:
                    tree[live, k] = np.minimum(tree[live, 2 * k], tree[live, 2 * k + 1])
                    k >>= 1
            live = live[tree[live, 1] < _NONE]
        return [[t for t in own if t >= 0] for own in token.tolist()]


class _Words(dict):
    """The tokens of every word that a task has met so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.merge = ranks, _Merger(ranks)

    def learn(self, words: set[str]) -> None:
        """Finds the tokens of all new words, together those of about the same length."""
        if len(self) > _KEPT:
            self.clear()
        groups: dict[int, list[str]] = {}
        for word in words.difference(self):
            data = word.encode()
            if data in self.ranks:
                self[word] = [self.ranks[data]]
            elif len(data) > 16:
                self[word] = merge_bytes(data, self.ranks)
            else:
                groups.setdefault((len(data) - 1).bit_length(), []).append(word)
        for group in groups.values():
            self.update(zip(group, self.merge([w.encode() for w in group])))

    def ids(self, words: list[str]) -> np.ndarray:
        """The tokens of words one after another."""
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int32)


def slices(text: str, size: int = _SLICE) -> Iterator[str]:
    """A long text in parts of about ``size`` characters, cut where a blank follows another sign.

    No word of :data:`SPLIT_PATTERN` reaches over such a place, so the parts can be split on their own.
    """
    at = 0
    while len(text) - at > size:
        cut = _CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at: cut.end()]
        at = cut.end()
    yield text[at:] if at else text


def encode(docs: DataFrame, vocabulary: ByteVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text as token ids: ``doc_id`` and ``ids``, one row per input row.

    A null or empty text has no ids. Special tokens' names in a text are plain
    text. Other columns are not looked at. Long texts are worked on in parts
    of about a million characters; only the ids are held for a whole text.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, split = _Words(vocabulary.ranks), regex.compile(vocabulary.pattern).findall
        for batch in small_batches(batches, limit=_SLICE):
            found = []
            texts = [text or "" for text in batch["text"].to_pylist()]
            if len(texts) > 1:
                own = list(map(split, texts))
                words.learn(set(chain.from_iterable(own)))
                found = list(map(words.ids, own))
            else:
                for part in slices(texts[0]):
                    own = split(part)
                    words.learn(set(own))
                    found.append(words.ids(own))
                found = [np.concatenate(found)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), np.concatenate(found))],
                                  names=["doc_id", "ids"])

    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>")


def joined_bytes(ids: np.ndarray, pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
    """The bytes behind ids, a bounded part at a time."""
    for at in range(0, len(ids), _SLICE // 4):
        own = ids[at: at + _SLICE // 4]
        after = np.cumsum(sizes[own])
        yield pool[np.arange(after[-1]) + np.repeat(starts[own] - after + sizes[own], sizes[own])].tobytes()


def decode(encoded: DataFrame, vocabulary: ByteVocabulary, ids_col: str = "ids") -> DataFrame:
    """Adds ``content``: the exact bytes behind the ids. Null ids give null, no ids give no bytes."""
    known = {rank: token for token, rank in vocabulary.ranks.items()}
    table = [known.get(i, b"") for i in range(max(known) + 1)]

    @F.arrow_udf("binary")
    def content(ids: pa.Array) -> pa.Array:
        pool, sizes = np.frombuffer(b"".join(table), np.uint8), np.array(list(map(len, table)), dtype=np.int32)
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        return pa.array([
            None if own.values is None else b"".join(joined_bytes(own.values.to_numpy(), pool, starts, sizes))
            for own in ids], pa.binary())

    return encoded.withColumn("content", content(F.col(ids_col)))
