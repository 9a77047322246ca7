"""Texts as pieces of a SentencePiece vocabulary, with the N best segmentations, and back."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush, nsmallest
from itertools import chain, count
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.byte_pairs import joined_bytes
from clickweave.llm.memory import tidy
from clickweave.llm.texthash import small_batches

SCALE = 10**6
_KEPT = 300_000  # segments whose result a worker remembers
_CELLS = 1 << 17  # characters of segments that are solved together
_LONG = 1000  # characters of a segment that is solved on its own
_BATCH = 1 << 20  # bytes of text that are worked on at a time
_NBEST = "array<struct<score double, changes array<struct<at int, drop int, ids array<int>>>>>"


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary: the id and cost of each piece, and the bytes behind each id.

    Costs are negative log probabilities in whole millionths, so equal paths
    tie exactly. ``heads`` holds every beginning of a piece.
    """

    pieces: dict[str, tuple[int, int]]
    heads: frozenset[str]
    content: list[bytes]
    byte_ids: list[int] | None
    unknown: int
    fallback_cost: int
    segments: str

    def fallback(self, char: str) -> tuple[int, ...]:
        """The ids of a character that is no piece: its bytes, or the unknown piece."""
        return tuple(self.byte_ids[b] for b in char.encode()) if self.byte_ids else (self.unknown,)


def load_pieces(path: str) -> PieceModel:
    """Reads a SentencePiece model file on the driver.

    A unigram model's scores are log probabilities. Those of a merge-based model
    are merge ranks; a piece then has the probability that Zipf's law gives its
    rank. Pieces are expected to hold blanks only at their beginning.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    scores = [model.get_score(i) for i in range(size)]
    ranked = all(s == int(s) for s in scores)
    pieces, content, byte_ids = {}, [b""] * size, [-1] * 256
    for i in range(size):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            byte_ids[value], content[i] = i, bytes([value])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace("▁", " ")
            if " " in piece.lstrip(" "):
                raise ValueError(f"piece {i} has a blank behind other characters")
            content[i] = piece.encode()
            rank = min(-scores[i], size) if ranked else -scores[i]
            pieces[piece] = i, round(SCALE * (log(2 + rank) if ranked else rank))
    cut = "\n" if not any("\n" in p for p in pieces) else ""
    return PieceModel(
        pieces, frozenset(p[:k] for p in pieces for k in range(1, len(p) + 1)), content,
        byte_ids if min(byte_ids) >= 0 else None, model.unk_id(),
        max((c for _, c in pieces.values()), default=0) + 10 * SCALE, f" *[^ {cut}]+| +|{cut or ' '}")


def _edges(text: str, model: PieceModel) -> Iterator[tuple[int, int, int, tuple[int, ...]]]:
    """The lattice: start, end, cost and ids of every piece that fits, by start."""
    pieces, heads, n = model.pieces, model.heads, len(text)
    for i in range(n):
        for j in range(i + 1, n + 1):
            part = text[i:j]
            if part not in heads:
                break
            found = pieces.get(part)
            if found is not None:
                yield i, j, found[1], found[:1]
        if text[i] not in pieces:
            ids = model.fallback(text[i])
            yield i, i + 1, model.fallback_cost * len(ids), ids


class _Table:
    """The vocabulary by hashes of its pieces, for many lookups at once."""

    MULT = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, model: PieceModel):
        self.model, self.longest = model, max(map(len, model.pieces), default=1)
        names = list(model.pieces)
        keys = np.array([self.hashes(self.codes([p]))[len(p)][0, 0] for p in names], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([model.pieces[names[k]][0] for k in order], dtype=np.int64)
        self.costs = np.array([model.pieces[names[k]][1] for k in order], dtype=np.float64)
        self.slot = np.searchsorted(self.keys >> np.uint64(44), np.arange(1 << 20)).astype(np.int32)
        self.filled = np.zeros(1 << 20, dtype=bool)
        self.filled[self.keys >> np.uint64(44)] = True

    @staticmethod
    def codes(texts: list[str]) -> np.ndarray:
        return np.array(texts).view(np.uint32).reshape(len(texts), -1)

    def hashes(self, codes: np.ndarray) -> dict[int, np.ndarray]:
        """For each length, hashes of the characters from every place on."""
        char = (codes.astype(np.uint64) + np.uint64(1)) * self.MULT
        char ^= char >> np.uint64(29)
        out = {1: char * self.MULT}
        for k in range(2, min(self.longest, codes.shape[1]) + 1):
            longer = (out[k - 1][:, :-1] ^ (out[k - 1][:, :-1] >> np.uint64(31))) + char[:, k - 1:]
            out[k] = longer * self.MULT
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each hash in the vocabulary, or -1."""
        out = np.full(len(keys), -1)
        maybe = np.flatnonzero(self.filled[keys >> np.uint64(44)])
        at = self.slot[keys[maybe] >> np.uint64(44)]
        for _ in range(4):  # more than four keys in a slot are looked up one by one below
            hit = self.keys[np.minimum(at, len(self.keys) - 1)] == keys[maybe]
            out[maybe[hit]] = at[hit]
            maybe, at = maybe[~hit], at[~hit] + 1
        if len(maybe):
            at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
            hit = self.keys[at] == keys[maybe]
            out[maybe[hit]] = at[hit]
        return out


def best_segmentations(texts: list[str], table: _Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Viterbi over many short texts at once.

    Returns the ids of all best paths one after another, and for each text how
    many of them are its own, their cost, and how much more the second best
    path costs.

    The second best path leaves the best one at a node where another piece
    arrives; the least such detour is its extra cost.
    """
    codes = table.codes(texts)
    n, width = codes.shape
    size = np.array([len(t) for t in texts])
    cost, second = (np.full((width + 1, n), np.inf) for _ in range(2))
    cost[0] = 0
    step, piece = (np.zeros((width + 1, n), dtype=np.int64) for _ in range(2))
    lookup = {}
    for k, keys in table.hashes(codes).items():
        lookup[k] = table.find(keys.T.ravel()).reshape(width - k + 1, n)
    for j in range(1, width + 1):
        for k in range(1, min(table.longest, j) + 1):
            found = lookup[k][j - k]
            hit = np.flatnonzero(found >= 0)
            if k == 1 and len(hit) < n:
                for i in np.flatnonzero((found < 0) & (size >= j)).tolist():
                    bytes_ = len(table.model.fallback(texts[i][j - 1]))
                    cost[j, i], step[j, i], piece[j, i] = cost[j - 1, i] + table.model.fallback_cost * bytes_, 1, -1
            if len(hit):
                total = cost[j - k, hit] + table.costs[found[hit]]
                old = cost[j, hit]
                better = total < old
                second[j, hit] = np.minimum(second[j, hit], np.where(better, old, total))
                won = hit[better]
                cost[j, won], step[j, won], piece[j, won] = total[better], k, table.ids[found[won]]
    at, rows, gap, path = size.copy(), np.arange(n), np.full(n, np.inf), []
    none = np.iinfo(np.int64).max
    while (at > 0).any():
        gap = np.minimum(gap, np.where(at > 0, second[at, rows] - cost[at, rows], np.inf))
        path.append(np.where(at > 0, np.where(piece[at, rows] < 0, -at, piece[at, rows]), none))
        at = at - np.where(at > 0, step[at, rows], 0)
    ids = np.array(path).T[:, ::-1]
    real = ids != none
    owner, ids, counts = np.repeat(rows, real.sum(axis=1)), ids[real], real.sum(axis=1)
    if (ids < 0).any():  # characters that are no piece, by their place
        odd = np.flatnonzero(ids < 0)
        own = [table.model.fallback(texts[i][-k - 1]) for i, k in zip(owner[odd].tolist(), ids[odd].tolist())]
        sizes = np.ones(len(ids), dtype=np.int64)
        sizes[odd] = list(map(len, own))
        counts, first = np.bincount(owner, sizes, n).astype(np.int64), (np.cumsum(sizes) - sizes)[odd]
        ids = np.repeat(ids, sizes)
        for i, found in zip(first.tolist(), own):
            ids[i: i + len(found)] = found
    return ids.astype(np.int32), counts, cost[size, rows], gap


def long_segmentation(text: str, model: PieceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same for one long text: a few numbers for each of its characters are held, not one for each piece that might fit."""
    cost, second = (array("d", [float("inf")]) * (len(text) + 1) for _ in range(2))
    step, cost[0] = array("i", [0]) * (len(text) + 1), 0
    for i, j, own, _ in _edges(text, model):
        total = cost[i] + own
        if total <= cost[j]:
            cost[j], second[j], step[j] = total, cost[j], j - i
        else:
            second[j] = min(second[j], total)
    ids, at, gap = array("i"), len(text), float("inf")
    while at:
        gap = min(gap, second[at] - cost[at])
        part = text[at - step[at]: at]
        ids.extend(reversed(model.pieces[part][:1] if part in model.pieces else model.fallback(part)))
        at -= step[at]
    ids.reverse()
    return np.array(ids, np.int32), np.array([len(ids)]), np.array([cost[-1]]), np.array([gap])


def nbest_segmentations(text: str, model: PieceModel, n: int) -> list[tuple[int, tuple[int, ...]]]:
    """The ``n`` cheapest paths through the lattice as (cost, ids), fewer if there are no more.

    The forward pass gives every node the cost of its best path from the
    beginning. Searching back from the end, this is exactly what a partial
    path still has to pay, so complete paths leave the agenda in order.
    """
    arriving: list[list] = [[] for _ in range(len(text) + 1)]
    ahead: list[float] = [0] + [float("inf")] * len(text)
    for i, j, own, ids in _edges(text, model):
        arriving[j].append((i, own, ids))
        ahead[j] = min(ahead[j], ahead[i] + own)
    agenda, order, out = [(ahead[-1], len(text), 0, 0, None)], count(1), []
    while agenda and len(out) < n:
        total, at, _, paid, path = heappop(agenda)
        if at == 0:
            ids = []
            while path:
                ids.append(path[0])
                path = path[1]
            out.append((total, tuple(chain.from_iterable(ids))))
            continue
        for i, own, ids in arriving[at]:
            heappush(agenda, (paid + own + ahead[i], i, next(order), paid + own, (ids, path)))
    return out


class _Encoder:
    """Encodes texts segment by segment. No piece reaches over the beginning of a
    word, so the best paths of a text are put together from those of its
    segments. The first segments that a task meets are remembered."""

    def __init__(self, model: PieceModel, n: int):
        self.model, self.n, self.table = model, n, _Table(model)
        self.split = re.compile(model.segments).findall
        self.place: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.costs, self.gaps = np.zeros(0), np.zeros(0)
        self.alternatives: dict[str, list] = {}

    def learn(self, segments: set[str]) -> None:
        """Finds the best path of every segment that is not yet known."""
        if len(self.place) > _KEPT:
            for segment, i in list(self.place.items()):
                if i >= _KEPT:
                    del self.place[segment]
            self.ids = self.ids[: self.counts[:_KEPT].sum()]
            self.counts, self.costs, self.gaps = (x[:_KEPT] for x in (self.counts, self.costs, self.gaps))
        new, at = sorted(segments.difference(self.place), key=len), 0
        parts = [(self.ids, self.counts, self.costs, self.gaps)]
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        while at < len(new):
            to, most = at + 1, max(8, len(new[at]) * 5 // 4)
            while to < len(new) and (to - at) * most < _CELLS and len(new[to]) <= most:
                to += 1
            parts.append(best_segmentations(new[at:to], self.table) if most < _LONG else long_segmentation(new[at], self.model))
            to = to if most < _LONG else at + 1
            at = to
        self.ids, self.counts, self.costs, self.gaps = map(np.concatenate, zip(*parts))

    def options(self, segment: str) -> list:
        found = self.alternatives.get(segment)
        if found is None:
            if len(self.alternatives) > _KEPT // 10:
                self.alternatives.clear()
            found = self.alternatives[segment] = nbest_segmentations(segment, self.model, self.n)
        return found

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list]:
        """The ids of all texts one after another, where each text's begin, and the n best paths of each."""
        split = [self.split(" " + t) if t else [] for t in texts]
        self.learn(set(chain.from_iterable(split)))
        where = np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64)
        bounds = np.concatenate(([0], np.cumsum(list(map(len, split)))))
        counts, gaps = self.counts[where], self.gaps[where]
        after = np.concatenate(([0], np.cumsum(counts)))
        first = (np.cumsum(self.counts) - self.counts)[where]
        ids = self.ids[np.arange(after[-1]) + np.repeat(first - after[:-1], counts)]
        costs = np.concatenate(([0], np.cumsum(self.costs[where])))[bounds]
        best = [None if text is None else self.best(own, gaps[a:b], after[a:b] - after[a], total)
                for text, own, a, b, total in zip(texts, split, bounds[:-1], bounds[1:], np.diff(costs))]
        return ids, after[bounds], best

    def best(self, segments: list[str], gaps: np.ndarray, first: np.ndarray, total: float) -> list[dict]:
        """The n best paths of a text: they change at most the n - 1 segments that are cheapest to change."""
        found, most = [(0, ())], min(self.n - 1, len(gaps))
        if most:
            cheap = np.flatnonzero(gaps <= np.partition(gaps, most - 1)[most - 1])
            cheap = cheap[np.argsort(gaps[cheap], kind="stable")][:most]
            for at in cheap[gaps[cheap] < np.inf].tolist():
                own = self.options(segments[at])
                found = nsmallest(self.n, (
                    (extra + cost - own[0][0], changed + ((at, k),) * bool(k))
                    for extra, changed in found for k, (cost, _) in enumerate(own)))
        return [{"score": -(total + extra) / SCALE, "changes": [
            {"at": int(first[at]), "drop": int(self.counts[self.place[segments[at]]]),
             "ids": list(self.options(segments[at])[k][1])}
            for at, k in sorted(changed)]} for extra, changed in found]


def encode(docs: DataFrame, model: PieceModel, nbest: int = 4, id_col: str = "doc_id",
           text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Every whole text as piece ids: ``doc_id``, ``ids`` and ``nbest``.

    ``ids`` is the best segmentation. ``nbest`` lists the best ``nbest`` ones with
    their log probabilities, each as its changes to ``ids``: from piece ``at``
    on, ``drop`` pieces are replaced by others. The first has no changes. Like
    SentencePiece, the text is given a blank in front. A null text has null in
    both columns, an empty one no ids. The columns in ``carry`` follow unchanged,
    and rows stay in their order.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *carry)
    kind = rows.schema["doc_id"].dataType.simpleString()
    more = "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in carry)
    best = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
        [("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(model, nbest)
        for batch in small_batches(batches, limit=_BATCH):
            ids, bounds, paths = encoder(batch["text"].to_pylist())
            own = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids, mask=batch["text"].is_null())
            yield pa.record_batch([batch["doc_id"], own, pa.array(paths, best), *(batch[c] for c in carry)],
                                  names=["doc_id", "ids", "nbest", *carry])

    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, nbest {_NBEST}{more}")


def decoded_texts(ids: pa.Array, content: list[bytes]) -> pa.Array:
    """The texts behind lists of ids, without the blank that encoding puts in front."""
    pool = np.frombuffer(b"".join(content), np.uint8)
    sizes = np.array(list(map(len, content)))
    starts = np.cumsum(sizes) - sizes
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    counts = np.diff(ids.offsets.to_numpy())
    after = np.concatenate(([0], np.cumsum(sizes[flat])))
    data = np.frombuffer(b"".join(joined_bytes(flat, pool, starts, sizes)), np.uint8)
    bounds = after[np.concatenate(([0], np.cumsum(counts)))]
    full = np.diff(bounds) > 0
    data = np.delete(data, bounds[:-1][full])
    bounds = bounds - np.concatenate(([0], np.cumsum(full)))
    raw = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    try:
        texts = raw.cast(pa.string())
    except pa.ArrowInvalid:  # ids whose bytes are no whole characters
        texts = pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())
    return pc.if_else(ids.is_valid(), texts, None)


def decode(encoded: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Adds ``text``: the exact text behind the ids. Null ids give a null text, control pieces add nothing."""
    content = model.content

    @F.arrow_udf("string")
    @tidy
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield decoded_texts(ids, content)

    return encoded.withColumn("text", text_of(F.col(ids_col)))


def apply_changes(ids: list[int], changes: list) -> list[int]:
    """Another segmentation of the same text, from the best one and its entry in ``nbest``."""
    out, at = [], 0
    for change in changes:
        out += ids[at: change["at"]] + list(change["ids"])
        at = change["at"] + change["drop"]
    return out + ids[at:]
