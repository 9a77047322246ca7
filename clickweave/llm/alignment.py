"""Which tokens of two tokenizers stand for each other, counted over all documents.

Both tokenizers cut a text into runs of bytes. Where both have a boundary the
text falls into groups, and every token of one side is linked with every token of the other in
its group. How many documents link a pair of tokens is counted with sorted runs outside of
memory: documents are taken in blocks, each block writes its pairs as compressed runs, one for
each residue of the first side's id, and runs are merged with a heap.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from heapq import merge
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.byte_pairs import slices
from clickweave.llm.texthash import small_batches
from clickweave.session import stored

RESIDUES = 16
_PART = 1 << 20
_KEPT = 250_000  # segments that a task remembers
_RUN_ROWS = 1 << 14
# A blank, its word and what follows up to the next blank behind a word. Tokens of neither side reach over its ends.
_SEGMENT = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?| \s*\Z")


@dataclass(frozen=True)
class ByteTokens:
    """A byte-level tokenizer: its definition as JSON and the bytes behind each id."""

    definition: str
    content: list[bytes]

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@dataclass(frozen=True)
class PieceTokens:
    """A SentencePiece model, which puts a blank in front of each text, and the bytes behind each id."""

    definition: bytes
    content: list[bytes]

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=self.definition)
        return lambda texts: model.encode([t[1:] for t in texts], num_threads=1)


def load_byte_tokens(path: str) -> ByteTokens:
    """Reads a byte-level tokenizer's JSON file on the driver.

    Its entries write a byte that prints as the character of that number, and
    all others, in order, as the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(b): b for b in printed}
    value |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
    vocabulary = json.loads(definition)["model"]["vocab"]
    content = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if all(c in value for c in token):
            content[i] = bytes(value[c] for c in token)
    return ByteTokens(definition, content)


def load_piece_tokens(path: str) -> PieceTokens:
    """Reads a SentencePiece model on the driver. Its pieces may hold blanks only at their beginning."""
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as file:
        definition = file.read()
    model, content = SentencePieceProcessor(model_proto=definition), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            content.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            content.append(b"")
        else:
            content.append(piece.replace("▁", " ").encode())
            if b" " in content[-1].lstrip(b" "):
                raise ValueError(f"piece {i} has a blank behind other characters")
    return PieceTokens(definition, content)


class _Bytes:
    """The bytes behind ids, joined for many ids at once."""

    def __init__(self, content: list[bytes]):
        self.pool = np.frombuffer(b"".join(content), np.uint8)
        self.sizes = np.array(list(map(len, content)))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        after = np.cumsum(self.sizes[ids])
        total = after[-1] if len(after) else 0
        return self.pool[np.arange(total) + np.repeat(self.starts[ids] - after + self.sizes[ids], self.sizes[ids])]


def _rows_between(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as counted, one run after another."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class _Aligner:
    """Aligns texts segment by segment; the segments that a task has met are remembered."""

    def __init__(self, a: ByteTokens | PieceTokens, b: ByteTokens | PieceTokens):
        self.encoders, self.bytes = (a.encoder(), b.encoder()), (_Bytes(a.content), _Bytes(b.content))
        self.width, names = len(b.content), max(len(a.content), len(b.content))
        self.names = np.array([f"{sign}{i}" for sign in ";|," for i in range(names)], dtype=object).reshape(3, -1)
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.text: list[str] = []
        self.figures = np.zeros((0, 5), np.int64)  # tokens of either side, groups, links, whether the bytes agree
        self.links = self.first = np.zeros(0, np.int64)

    def _encoded(self, segments: list[str], raw: np.ndarray, sizes: np.ndarray) -> tuple[list, np.ndarray]:
        """Both sides' ids, and which segments both sides give back byte by byte."""
        sides, same = [], np.ones(len(segments), dtype=bool)
        starts = np.cumsum(sizes) - sizes
        for encode, content in zip(self.encoders, self.bytes):
            found = encode(segments)
            counts = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.int64, counts.sum())
            owner = np.repeat(np.arange(len(found)), counts)
            own = np.bincount(owner, content.sizes[ids], len(found)).astype(np.int64)
            equal = own == sizes
            joined = content(ids[equal[owner]])
            wrong = np.repeat(np.flatnonzero(equal), own[equal])[joined != raw[_rows_between(starts[equal], sizes[equal])]]
            equal[wrong] = False
            same &= equal
            sides.append((ids, owner))
        return [(ids[same[owner]], owner[same[owner]]) for ids, owner in sides], same

    def learn(self, segments: set[str]) -> None:
        """Aligns all segments that are not yet known."""
        if len(self.place) > _KEPT:
            self.forget()
        new = list(segments.difference(self.place))
        if not new:
            return
        written = [s.encode() for s in new]
        sizes = np.fromiter(map(len, written), np.int64, len(new))
        ((a, owner_a), (b, owner_b)), same = self._encoded(new, np.frombuffer(b"".join(written), np.uint8), sizes)
        ends_a, ends_b = np.cumsum(self.bytes[0].sizes[a]), np.cumsum(self.bytes[1].sizes[b])
        at = np.minimum(np.searchsorted(ends_b, ends_a), max(len(ends_b) - 1, 0))
        common = ends_a[ends_b[at] == ends_a]
        in_a, in_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        size_a, size_b = np.bincount(in_a, minlength=len(common)), np.bincount(in_b, minlength=len(common))
        first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        links = np.repeat(a, size_b[in_a]) * self.width + b[_rows_between(first_b[in_a], size_b[in_a])]

        # Written form: a group's tokens of one side, then of the other, each with the sign that stands before it.
        signs = np.empty(len(a) + len(b), dtype=object)
        signs[np.arange(len(a)) + first_b[in_a]] = self.names[np.where(np.arange(len(a)) == first_a[in_a], 0, 2), a]
        signs[np.arange(len(b)) + (first_a + size_a)[in_b]] = self.names[np.where(np.arange(len(b)) == first_b[in_b], 1, 2), b]
        signs = signs.tolist()
        count = lambda owner: np.bincount(owner, minlength=len(new))
        group_owner = owner_a[first_a]
        figures = np.stack([count(owner_a), count(owner_b), count(group_owner),
                            np.bincount(group_owner, size_a * size_b, len(new)).astype(np.int64), same], axis=1)
        ends = np.cumsum(figures[:, 0] + figures[:, 1]).tolist()
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.text += ["".join(signs[i:j]) for i, j in zip([0] + ends, ends)]
        self.figures = np.concatenate([self.figures, figures])
        self.links = np.concatenate([self.links, links])
        self.first = np.cumsum(self.figures[:, 3]) - self.figures[:, 3]

    def block(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For all texts of a block their figures, their groups' digests, and the
        sorted (pair, text) keys of every single link."""
        total, digests, keys = np.zeros((len(texts), 5), np.int64), [None] * len(texts), [np.zeros(0, np.int64)]
        waiting, size = [], 0

        def work() -> None:
            split = [_SEGMENT.findall(part) for _, part in waiting]
            self.learn(set(chain.from_iterable(split)))
            where = np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64)
            texts_of = np.repeat([i for i, _ in waiting], list(map(len, split)))
            own = self.figures[where]
            own[:, 4] = 1 - own[:, 4]
            np.add.at(total, texts_of, own)
            keys.append(self.links[_rows_between(self.first[where], own[:, 3])] * len(texts) + np.repeat(texts_of, own[:, 3]))
            for (i, _), segments in zip(waiting, split):
                written = "".join([self.text[self.place[s]] for s in segments]).encode()
                if digests[i] is None:
                    digests[i], written = hashlib.sha256(), written[1:]
                digests[i].update(written)
            waiting.clear()

        for i, text in enumerate(texts):
            for part in slices(" " + text) if text else ():
                waiting.append((i, part))
                size += len(part)
                if size >= _PART:
                    work()
                    size = 0
        if waiting:
            work()
        wrong = total[:, 4] > 0
        total[wrong] = 0
        links = np.concatenate(keys)
        if wrong.any():
            links = links[~wrong[links % len(texts)]]
        links.sort()
        return total[:, :4], ["" if d is None or bad else d.hexdigest() for d, bad in zip(digests, wrong)], links


def _packed(columns: list[np.ndarray], cuts: np.ndarray | None = None) -> bytes:
    """Equally long columns as compressed batches that end at some of ``cuts`` (default: anywhere)."""
    sink, n = pa.BufferOutputStream(), len(columns[0])
    names = [str(i) for i in range(len(columns))]
    bounds = list(range(0, n, _RUN_ROWS)) + [n]
    if cuts is not None:
        bounds = np.unique(np.append(cuts, n)[np.searchsorted(cuts, bounds)]).tolist()
    first = pa.record_batch([pa.array(c[:0]) for c in columns], names=names)
    with pa.ipc.new_stream(sink, first.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        for i, j in zip(bounds, bounds[1:]):
            out.write_batch(pa.record_batch([pa.array(c[i:j]) for c in columns], names=names))
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> Iterator[list[np.ndarray]]:
    for batch in pa.ipc.open_stream(data):
        yield [c.to_numpy() for c in batch.columns]


def _heads(a: np.ndarray) -> np.ndarray:
    """Where another value begins in a sorted column."""
    return np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else np.zeros(0, np.int64)


def _block_rows(batches: Iterator[pa.RecordBatch], a, b, limit: int) -> Iterator[pa.RecordBatch]:
    aligner, number = _Aligner(a, b), TaskContext.get().partitionId() << 32
    for batch in small_batches(batches, limit=limit):
        n = batch.num_rows
        figures, digests, links = aligner.block(batch["text"].to_pylist())
        heads = _heads(links)
        times = np.diff(np.append(heads, len(links)))
        code, place = np.divmod(links[heads], n)
        residue = code // aligner.width % RESIDUES
        runs = []
        for r in np.unique(residue).tolist():
            own = residue == r
            pairs = code[own]
            first = _heads(pairs)
            left, right = np.divmod(pairs[first], aligner.width)
            docs = np.diff(np.append(first, len(pairs)))
            runs.append((r, _packed([left.astype(np.int32), right.astype(np.int32), docs], _heads(left)),
                         _packed([place[own].astype(np.int32), times[own].astype(np.int32)])))
        none = lambda kind, size: pa.nulls(size, kind)
        k = len(runs)
        yield pa.record_batch([
            pa.repeat(pa.scalar(number, pa.int64()), n + k),
            pa.concat_arrays([pa.array(range(n), pa.int32()), none(pa.int32(), k)]),
            pa.concat_arrays([batch["doc_id"], none(batch["doc_id"].type, k)]),
            *(pa.concat_arrays([pa.array(c), none(pa.int64(), k)]) for c in figures.T.copy()),
            pa.concat_arrays([pa.array(digests, pa.string()), none(pa.string(), k)]),
            pa.concat_arrays([none(pa.int32(), n), pa.array([r for r, _, _ in runs], pa.int32())]),
            *(pa.concat_arrays([none(pa.binary(), n), pa.array([x[i] for x in runs], pa.binary())]) for i in (1, 2)),
        ], names=["block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "residue", "pairs", "records"])
        number += 1


def _by_token(run: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The tokens of the first side in a run, in order, each with its partners and counts."""
    for a, b, n, *_ in _unpacked(run):
        bounds = np.append(_heads(a), len(a)).tolist()
        for i, j in zip(bounds, bounds[1:]):
            yield int(a[i]), b[i:j], n[i:j]


def merge_runs(runs: list[bytes]) -> bytes:
    """One run out of many, with the counts of equal pairs added up.

    A heap over the runs brings all partners of one token together, so whether a
    pair has its token's highest count is known as soon as that token is done.
    """
    out = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int8))]
    for token, found in groupby(merge(*map(_by_token, runs), key=itemgetter(0)), itemgetter(0)):
        parts = list(found)
        b, n = parts[0][1:]
        if len(parts) > 1:
            b, where = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
            counts = np.zeros(len(b), np.int64)
            np.add.at(counts, where, np.concatenate([p[2] for p in parts]))
            n = counts
        out.append((np.full(len(b), token, np.int32), b, n, (n == n.max()).astype(np.int8)))
    columns = [np.concatenate(c) for c in zip(*out)]
    return _packed(columns, _heads(columns[0]))


def _merge_group(key: tuple, table: pa.Table) -> pa.Table:
    return pa.table({"residue": pa.array([key[0].as_py()], pa.int32()), "run": pa.array([key[1].as_py()], pa.int64()),
                     "pairs": pa.array([merge_runs(table["pairs"].to_pylist())], pa.binary())})


def _give_back(blocks: pa.Table, counted: pa.Table) -> pa.Table:
    """For the texts of each block, how many links have their token's highest count, and the sum of all links' counts."""
    out = {"block": [], "place": [], "n_best": [], "count_sum": []}
    if blocks.num_rows:
        a, b, n, best = map(np.concatenate, zip(*_unpacked(counted["pairs"][0].as_py())))
        known = a.astype(np.int64) << 32 | b
    for block, pairs, records in zip(*(blocks[c] for c in ("block", "pairs", "records"))):
        left, right, docs = map(np.concatenate, zip(*_unpacked(pairs.as_py())))
        place, times = map(np.concatenate, zip(*_unpacked(records.as_py())))
        at = np.repeat(np.searchsorted(known, left.astype(np.int64) << 32 | right), docs)
        sums = np.zeros((place.max() + 1, 3), np.int64)
        np.add.at(sums, place, np.stack([times, times * best[at], times * n[at]], axis=1))
        texts = np.flatnonzero(sums[:, 0])
        for name, column in zip(out, (np.full(len(texts), block.as_py()), texts, *sums[texts, 1:].T)):
            out[name].append(column)
    return pa.table({name: pa.array(np.concatenate([np.zeros(0, np.int64), *parts])) for name, parts in out.items()})


def align_tokenizers(docs: DataFrame, a: ByteTokens | PieceTokens, b: ByteTokens | PieceTokens,
                     id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 1 << 23,
                     fan_in: int = 256) -> DataFrame:
    """How two tokenizers' tokens of every whole text match, weighed by how common each match is in all texts.

    Both sides encode a blank and the text. Byte offsets where tokens of both sides end cut
    the text into groups; all pairs of an ``a`` and a ``b`` token in one group are
    links. A pair's count is the number of rows that link it. Returns one row per input row: ``doc_id``,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose count is the highest of their ``a`` token,
    ties included), ``count_sum`` (over all links) and ``groups_sha256``, a digest of the groups written
    as ``a1,a2|b1;a3|b2,b3``. A null or empty text, and one that either side doesn't give back
    byte by byte, has no tokens: zeros and an empty string. Repeated rows count each. Other columns are not looked at.

    Blocks of ``block_bytes`` of text bound the memory of a task, except for a run of text without any blank, which is encoded as one.
    However common a token is, each block sends one count per pair, and at most about
    ``fan_in`` runs meet in one task.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    blocks = stored(rows.mapInArrow(partial(_block_rows, a=a, b=b, limit=block_bytes), (
        f"block long, place int, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "residue int, pairs binary, records binary")), "aligned_blocks")
    texts = blocks.where("place is not null").drop("residue", "pairs", "records")
    runs = blocks.where("residue is not null").select("block", "residue", "pairs", "records")

    groups = max(1, -(-runs.select("block").distinct().count() // fan_in))
    group = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).alias("run")
    merged, n = runs.select("residue", group("block", groups), "pairs"), groups
    while True:
        merged = merged.groupBy("residue", "run").applyInArrow(_merge_group, "residue int, run long, pairs binary")
        if n == 1:
            break
        n = -(-n // fan_in)
        merged = merged.select("residue", group("run", n), "pairs")
    counted = stored(merged, "token_pairs").select(
        "residue", F.explode(F.sequence(*(F.lit(x).cast("long") for x in (0, groups - 1)))).alias("run"), "pairs")
    back = runs.select("*", group("block", groups)).groupBy("residue", "run").cogroup(
        counted.groupBy("residue", "run")).applyInArrow(_give_back, "block long, place long, n_best long, count_sum long")
    sums = back.groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.join(sums, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0).cast("long")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("long")).alias("count_sum"), "groups_sha256")
