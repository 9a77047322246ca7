"""Exact nearest rows by inner product, searched best first in a metric tree."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from clickweave.session import stored

NODE_ROWS, PAGE_ROWS, QUERY_ROWS = 8192, 256, 2048
_NODE = ("node long, dims int, seed int, size int, ids binary, vectors binary, to_center binary, page_starts binary, "
         "to_parent binary, radius binary, norms binary")
_LOWEST = -2**62


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  factor: int = 64) -> DataFrame:
    """Vectors of whole numbers: floor(``factor`` x component), as (``vec_id``, ``v``).

    Rows without an id or vector, and those with a null or non-finite component,
    take no part. Of rows that repeat an id the smallest vector stands for it.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * factor).cast("long"))
    return (rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


def _matrix(lists: pa.Array, dims: int) -> np.ndarray:
    """Rows as one matrix; shorter vectors end in zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), dims), dtype=np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out[np.arange(dims) < sizes[:, None]] = values
    return out


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two matrices."""
    a, b = a.astype(float), b.astype(float)
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))


def _pages(rows: np.ndarray) -> list[np.ndarray]:
    """Splits rows into pages of near vectors: twice over, two far rows each draw the nearer half."""
    todo, out = [np.arange(len(rows))], []
    while todo:
        own = todo.pop()
        if len(own) <= PAGE_ROWS:
            out.append(own)
            continue
        one = own[_distance(rows[own[:1]], rows[own])[0].argmax()]
        far = _distance(rows[[one]], rows[own])[0]
        apart = far - _distance(rows[[own[far.argmax()]]], rows[own])[0]
        order = np.argsort(apart, kind="stable")
        todo += [own[order[: len(own) // 2]], own[order[len(own) // 2:]]]
    return out


def _node(node: int, seed: int, parent: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> dict:
    """A node as one row: its pages with routing object first, covering radius,
    distance to the parent, and every entry's distance to its routing object."""
    order, starts, near, parents, radius = [], [0], [], [], []
    for own in _pages(rows):
        middle = own[_distance(rows[own].mean(axis=0)[None], rows[own])[0].argmin()]
        apart = _distance(rows[[middle]], rows[own])[0]
        apart[own == middle] = -1
        by = np.lexsort((ids[own], apart))
        order.append(own[by])
        near.append(np.maximum(apart[by], 0))
        starts.append(starts[-1] + len(own))
        parents.append(_distance(parent[None], rows[[middle]])[0, 0])
        radius.append(near[-1][-1])
    order = np.concatenate(order)
    rows = rows[order]
    small = np.abs(rows).max(initial=0) < 2**15
    norms = np.maximum.reduceat((rows.astype(float) ** 2).sum(axis=1), starts[:-1])
    return {"node": node, "dims": rows.shape[1], "seed": seed, "size": len(ids), "ids": ids[order].tobytes(),
            "vectors": rows.astype(np.int16 if small else np.int64).tobytes(),
            "to_center": np.concatenate(near).tobytes(), "page_starts": np.array(starts).tobytes(),
            "to_parent": np.array(parents).tobytes(), "radius": np.array(radius).tobytes(), "norms": norms.tobytes()}


def _rows(data: bytes, count: int, dims: int) -> np.ndarray:
    kind = np.int16 if len(data) == 2 * count * dims else np.int64
    return np.frombuffer(data, kind).reshape(count, dims).astype(np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact whole inner products; by floating point where that is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return np.rint(a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**52 else a @ b.T


def _search(node: dict, parent: np.ndarray, ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores of at least ``least`` in one node, for many queries at once.

    With |x|^2 <= n on a page, q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2 is at most
    (|q|^2 + n - d^2) / 2 for a lower bound d of the distance. The first bound
    comes from the stored distance between page and parent, so most pages need
    not even a distance to their routing object. The pages are then visited in
    order of their bounds until no bound reaches a query's k-th score.
    """
    rows = _rows(node["vectors"], node["size"], node["dims"])
    own, near = np.frombuffer(node["ids"], np.int64), np.frombuffer(node["to_center"])
    starts = np.frombuffer(node["page_starts"], np.int64)
    radius, norms, to_parent = (np.frombuffer(node[c]) for c in ("radius", "norms", "to_parent"))
    scores, found = np.full((len(ids), k), _LOWEST), np.full((len(ids), k), -1)
    floor = np.maximum(least, _LOWEST)
    square = (queries.astype(float) ** 2).sum(axis=1)
    slack = 1e-6 * (square[:, None] + norms) + 1e-3
    reach = lambda d: (square[:, None] + norms - np.maximum(d - radius, 0) ** 2) / 2 + slack
    bound = reach(np.abs(_distance(queries, parent[None]) - to_parent))
    open_ = bound >= floor[:, None]
    pages = np.flatnonzero(open_.any(axis=0))
    center = np.full(bound.shape, np.inf)
    center[:, pages] = _distance(queries, rows[starts[:-1][pages]])
    bound = np.where(open_, np.minimum(bound, reach(np.where(open_, center, 0))), -np.inf)
    order = np.argsort(-bound, axis=1, kind="stable")
    live = np.arange(len(ids))
    for turn in range(len(radius)):
        page = order[live, turn]
        go = bound[live, page] >= floor[live]
        live, page = live[go], page[go]
        if not len(live):
            break
        for p in np.unique(page).tolist():
            q = live[page == p]
            # Entries too near to or far from the routing object to reach the k-th score are left out.
            span = np.sqrt(np.maximum(square[q] + norms[p] - 2 * floor[q].astype(float) + 2 * slack[q, p], 0))
            a, b = starts[p], starts[p + 1]
            lo = a + np.searchsorted(near[a:b], (center[q, p] - span).min() - 1e-6)
            hi = a + np.searchsorted(near[a:b], (center[q, p] + span).max() + 1e-6, "right")
            if lo >= hi:
                continue
            got = _products(queries[q], rows[lo:hi])
            got[own[lo:hi] == ids[q][:, None]] = _LOWEST
            every = np.concatenate([scores[q], got], axis=1)
            names = np.concatenate([found[q], np.broadcast_to(own[lo:hi], got.shape)], axis=1)
            best = np.lexsort((names, -every), axis=1)[:, :k]
            scores[q], found[q] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
            floor[q] = np.maximum(floor[q], scores[q, -1])
    scores[scores < least[:, None]] = _LOWEST
    return scores, found


def build_tree(vectors: DataFrame, fanout: int = 16) -> tuple[DataFrame, np.ndarray]:
    """The tree over (``vec_id``, ``v``): its nodes, one row each, and their parents' vectors.

    ``fanout`` rows, chosen by a hash, are the parents; every row goes to the
    nearest. A parent's rows are ordered by distance and cut into nodes of up to
    8192 rows, however many there are, and these into pages of up to 256.
    """
    dims = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fanout).select("v").toArrow()["v"]
    parents = _matrix(chosen.combine_chunks(), dims) if len(chosen) else np.zeros((1, dims), np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distance(_matrix(batch["v"], dims), parents)
            near = apart.argmin(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(near, pa.int32()),
                                   pa.array(apart[np.arange(len(near)), near])], names=["vec_id", "v", "seed", "far"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        at, held = TaskContext.get().partitionId() << 32, None

        def nodes(table: pa.Table, end: bool) -> Iterator[dict]:
            nonlocal at, held
            seeds = table["seed"].to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(seeds)) + 1, [len(seeds)]))
            for a, b in zip(cuts[:-1], cuts[1:]):
                while b - a >= NODE_ROWS or (a < b and (end or b < len(seeds))):
                    own = table.slice(a, min(NODE_ROWS, b - a)).combine_chunks()
                    seed = int(seeds[a])
                    yield _node(at, seed, parents[seed], own["vec_id"].to_numpy(),
                                _matrix(own["v"].combine_chunks(), dims))
                    at, a = at + 1, a + own.num_rows
                held = table.slice(a, b - a)

        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                table = pa.concat_tables([held, table]) if held is not None else table
                for row in nodes(table, False):
                    yield pa.RecordBatch.from_pylist([row], schema=schema)
        if held is not None and held.num_rows:
            for row in nodes(held, True):
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in _NODE.split(", ")])
    placed = vectors.mapInArrow(assign, "vec_id long, v array<long>, seed int, far double")
    return stored(placed.repartitionByRange("seed", "far", "vec_id").sortWithinPartitions("seed", "far", "vec_id")
                  .mapInArrow(pack, _NODE), "tree"), parents


def top_k(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """For every query the ``k`` rows of the highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` is a condition on ``vec_id``; those rows are looked up among all
    others. Equal scores rank by the smaller id. A query gets fewer rows only if
    the table has no more; an empty table gives an empty result. Vectors of
    different lengths compare as if the shorter one ended in zeros.

    Each query is first searched in its own node, which gives a score that its
    answers must reach. Blocks of queries then meet every other node, which
    skips all pages that cannot reach it.
    """
    nodes, parents = build_tree(vectors)
    wanted = vectors.where(queries).select("vec_id")
    names = "query_id long, v binary, home long, least long, ids array<long>, scores array<long>"
    total = nodes.agg(F.sum("size")).first()[0] or 0

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node in batch.to_pylist():
                ids = np.frombuffer(node["ids"], np.int64)
                asked = np.flatnonzero(np.isin(ids, node["asked"]))
                rows = _rows(node["vectors"], node["size"], node["dims"])[asked]
                for a in range(0, len(asked), QUERY_ROWS):
                    part = slice(a, a + QUERY_ROWS)
                    own = ids[asked[part]]
                    score, found = _search(node, parents[node["seed"]], own, rows[part], np.full(len(own), _LOWEST + 1), k)
                    yield pa.record_batch([
                        pa.array(own), pa.array([r.tobytes() for r in rows[part]], pa.binary()),
                        pa.array(np.full(len(own), node["node"])), pa.array(np.maximum(score[:, -1], _LOWEST + 1)),
                        *_lists(score, found)], names=[c.split()[0] for c in names.split(", ")])

    members = nodes.select("node", "ids").mapInArrow(_members, "node long, vec_id long")
    asked = members.join(wanted, "vec_id").groupBy("node").agg(F.collect_list("vec_id").alias("asked"))
    first = stored(nodes.join(asked, "node").mapInArrow(home, names), "first_answers")
    count = first.count()

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(a, QUERY_ROWS)
                columns = [part[c].to_numpy().tobytes() for c in ("query_id", "home", "least")]
                yield pa.record_batch([pa.array([x], pa.binary()) for x in (*columns, b"".join(part["v"].to_pylist()))],
                                      names=["query_ids", "homes", "leasts", "queries"])

    blocks = stored(first.select("query_id", "home", "least", "v").coalesce(max(1, ceil(count / QUERY_ROWS)))
                    .mapInArrow(block, "query_ids binary, homes binary, leasts binary, queries binary"), "query_blocks")

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids, homes, least = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "homes", "leasts"))
                away = homes != row["node"]
                asked = np.frombuffer(row["queries"], np.int64).reshape(len(ids), -1)[away]
                if len(asked):
                    score, found = _search(row, parents[row["seed"]], ids[away], asked, least[away], k)
                    some = (score > _LOWEST).any(axis=1)
                    yield pa.record_batch([pa.array(ids[away][some]), *_lists(score[some], found[some])],
                                          names=["query_id", "ids", "scores"])

    # Every block of queries against every node: that is the search itself, cut by the bounds.
    more = nodes.crossJoin(blocks).mapInArrow(rest, "query_id long, ids array<long>, scores array<long>")
    every = first.select("query_id", "ids", "scores").union(more).select(
        "query_id", F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            own = np.frombuffer(ids, np.int64)
            yield pa.record_batch([pa.array(np.full(len(own), node)), pa.array(own)], names=["node", "vec_id"])


def _lists(scores: np.ndarray, ids: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The answers of each query as lists, without empty places."""
    real = scores > _LOWEST
    ends = pa.array(np.concatenate(([0], np.cumsum(real.sum(axis=1)))), pa.int32())
    return pa.ListArray.from_arrays(ends, ids[real]), pa.ListArray.from_arrays(ends, scores[real])
