"""Conversations whose turns were lost, cut off, repeated or given the wrong role, repaired at the least cost.

A repaired conversation has an optional system turn and then user and assistant
turns in pairs, or no turn at all. The cheapest way there is found by parsing: a span of
turns has one cell for each pair of places in that pattern, which holds the cheapest
edits that lead from one place to the other. Short spans are combined into longer ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from clickweave.session import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
# Places in the pattern: 0 before any turn, 1 behind a system turn, 2 behind a user turn, 3 behind an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
LEGAL = ("su", "ua", "au")
_CACHED = 16  # spans of up to so many turns are remembered
_CELLS = "array<struct<start int, stop int, cost long, audit string>>"
_PIECE = ("part int, turns long, low long, high long, first_turn long, last_turn long, distinct_turns long, blank long, "
          "duplicate long, truncated long, illegal long, first_role string, last_role string, cells " + _CELLS)
_REPAIR = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

Cells = dict[tuple[int, int], tuple[int, str]]


def combined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together: from ``p`` to ``q`` through the best place between.

    Of equally cheap edits the smaller in ASCII order stay. Equally cheap edits of one
    span never begin with each other, so this choice holds whatever stands around the span.
    """
    out: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s:
                found = cost + more, audit + rest
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cells:
    """Turns that may be inserted between any two others: the cheapest way between all places."""
    step = {(p, p): (0, "") for p in range(4)}
    step |= {(p, q): (INSERT, "I") for (p, role), q in NEXT.items() if role in ROLES}
    return combined(combined(step, step), step)


INSERTIONS = _insertions()


@lru_cache(maxsize=1 << 16)
def _known_span(turns: str) -> Cells:
    return _span(turns)


def _span(turns: str) -> Cells:
    if len(turns) > 1:
        half = 1 << (len(turns) - 1).bit_length() - 1
        return combined(span(turns[:half]), span(turns[half:]))
    role, fault = turns.lower(), turns.isupper()
    cells = {(p, p): (DELETE, "D") for p in range(4)}
    if role != "x":
        for (p, needed), q in NEXT.items():
            if needed == role:
                cells[p, q] = TRUNCATED * fault, "K"
            elif needed in ROLES:
                cells[p, q] = REROLE + TRUNCATED * fault, "R"
    return combined(combined(INSERTIONS, cells), INSERTIONS)


def span(turns: str) -> Cells:
    """The cells of a span of turns, built up from spans of one, two, four and more.

    Each turn is a letter: ``s``, ``u``, ``a`` or ``o`` (any other) for its role, a
    capital if its text is cut off, and ``x`` for one that has to go.
    """
    return INSERTIONS if not turns else _known_span(turns) if len(turns) <= _CACHED else _span(turns)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """The least cost that makes a conversation whole, and its edits: a letter for each turn
    that is kept (K), given another role (R) or deleted (D), and for each inserted one (I)."""
    return _complete(span(turns))


def _complete(cells: Cells) -> tuple[int, str]:
    return min(cells[0, q] for q in COMPLETE if (0, q) in cells)


def _order(id_col: str) -> list[Column]:
    return [F.col(id_col), F.col("turn").asc_nulls_first(), F.col("digest").asc_nulls_first()]


def _turns(turns: DataFrame, id_col: str) -> DataFrame:
    """The columns in use, with a digest that names each role and text."""
    text = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(" "))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        text("role").alias("role"), text("text").alias("text"))
    return rows.withColumn("digest", F.unhex(F.sha2(F.to_json(F.struct("role", "text")), 256)))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each sorted partition holds of each conversation."""
    part, names = TaskContext.get().partitionId(), ["conv_id"] + [x.split()[0] for x in _PIECE.split(", ", 13)]
    conv, rows, done = None, [], []

    def close() -> None:
        if conv is None:
            return
        letters, faults, illegal = [], {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}, 0
        before = None
        for turn, role, digest, fault, repeated in rows:
            fault = fault if fault == "blank" else "duplicate" if repeated or before and digest == before[1] else fault
            faults[fault] += 1
            illegal += before is not None and before[0] + role not in LEGAL
            before = role, digest
            letter = role if role in ("s", "u", "a") else "o"
            letters.append({"blank": "x", "duplicate": "x", "truncated": letter.upper()}.get(fault, letter))
        known = [r[0] for r in rows if r[0] is not None]
        ends = (rows[0][0], rows[-1][0], rows[0][1], rows[-1][1]) if rows else (None,) * 4
        done.append((conv, part, len(rows), known[0] if known else None, known[-1] if known else None, *ends[:2],
                     len(set(known)), faults["blank"], faults["duplicate"], faults["truncated"], illegal, *ends[2:],
                     [{"start": p, "stop": q, "cost": c, "audit": a} for (p, q), (c, a) in span("".join(letters)).items()]))

    schema = None
    for batch in batches:
        schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), *(
            (n, pa.int32() if n == "part" else pa.string() if n.endswith("role") else pa.int64()) for n in names[1:-1]),
            ("cells", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))])
        for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "digest", "fault", "repeated"))):
            if row[0] != conv or conv is None:
                close()
                conv, rows = row[0], []
            if row[3] is not None:
                rows.append(row[1:])
        if len(done) > 1000:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema)
            done.clear()
    close()
    if done:
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema)


def _joined_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's pieces, which follow each other in order, put together."""
    now, total, schema = None, None, None

    def result() -> dict:
        cost, audit = _complete(total)
        gaps = now["high"] - now["low"] + 1 - now["distinct_turns"] if now["low"] is not None else 0
        return {"conv_id": now["conv_id"], "gaps": gaps, "cost": cost, "audit": audit,
                **{c: now[c] for c in ("blank", "duplicate", "truncated", "illegal")}}

    for batch in batches:
        schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), *(
            (x.split()[0], pa.string() if x.endswith("string") else pa.int64()) for x in _REPAIR.split(", "))])
        out = []
        for piece in batch.to_pylist():
            cells = {(c["start"], c["stop"]): (c["cost"], c["audit"]) for c in piece["cells"]}
            if now is None or piece["conv_id"] != now["conv_id"]:
                if now is not None:
                    out.append(result())
                now, total = piece, cells
                continue
            total = combined(total, cells)
            if now["turns"] and piece["turns"]:
                now["illegal"] += now["last_role"] + piece["first_role"] not in LEGAL
                now["distinct_turns"] -= now["last_turn"] is not None and now["last_turn"] == piece["first_turn"]
            for c in ("turns", "distinct_turns", "blank", "duplicate", "truncated", "illegal"):
                now[c] += piece[c]
            if piece["turns"]:
                now["last_turn"], now["last_role"] = piece["last_turn"], piece["last_role"]
            now["low"] = piece["low"] if now["low"] is None else now["low"]
            now["high"] = now["high"] if piece["high"] is None else piece["high"]
        yield pa.RecordBatch.from_pylist(out, schema)
    if now is not None:
        yield pa.RecordBatch.from_pylist([result()], schema)


def find_repairs(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that make it whole.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, a null role or text standing for one
    blank; other columns are not looked at. Turns are taken by number, those without one
    first, and those of one number by a digest of role and text. A turn without any text is blank, one whose
    role and text came earlier in its conversation is a duplicate, one that doesn't end with
    ``.``, ``!`` or ``?`` is truncated; only the first of these counts. Blank turns and
    duplicates have to go.

    Returns one row per conversation: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and ``audit`` (see :func:`cheapest_repair`). Ids
    in ``conversations`` that have no turn left get zeros and an empty audit.

    A conversation may hold a large share of all turns: its turns are sorted over
    several partitions, each partition parses its own span, and only the spans' cells meet.
    """
    rows = _turns(turns, id_col)
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    rows = rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "digest", fault.alias("fault"))
    first = rows.groupBy("conv_id", "digest").agg(
        F.min(F.struct("turn")).alias("first"), F.max(F.struct("turn")).alias("last")).where("first <> last")
    rows = rows.join(first.select("conv_id", "digest", "first"), ["conv_id", "digest"], "left").select(
        "conv_id", "turn", "initial", "digest", "fault",
        (F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))).alias("repeated"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).alias("conv_id")).distinct(), allowMissingColumns=True)
    kind = rows.schema["conv_id"].dataType.simpleString()
    pieces = (rows.repartitionByRange(*_order("conv_id")).sortWithinPartitions(*_order("conv_id"))
              .mapInArrow(_pieces, f"conv_id {kind}, {_PIECE}"))
    return (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(_joined_pieces, f"conv_id {kind}, {_REPAIR}"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carries out each conversation's edits while its turns pass by in order."""
    conv, edits, place, needed, odd, out = None, iter(()), 0, "user", False, []

    def put(role: str, text: str) -> None:
        nonlocal place, needed
        out.append((conv, place, role, text))
        place += 1
        needed = "user" if needed == "assistant" or odd and place == 1 else "assistant"

    for batch in batches:
        for conv_id, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                for _ in edits:
                    put(needed, "")
                conv, edits, place, needed = conv_id, iter(audit), 0, "user"
                odd = (len(audit) - audit.count("D")) % 2 == 1  # then a system turn comes first
                continue
            for edit in edits:
                if edit != "I":
                    if edit != "D":
                        put(role if edit == "K" else needed, text)
                    break
                put(needed, "")
        yield _turn_batch(out, batch)
        out = []
    for _ in edits:
        put(needed, "")
    if out:
        yield _turn_batch(out, batch)


def _turn_batch(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = (like["conv_id"].type, pa.int64(), pa.string(), pa.string())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "position", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of all conversations after the edits of :func:`find_repairs`: ``conv_id``, ``position``, ``role``, ``text``.

    Inserted turns have no text. Each conversation's turns stand together in one partition, by position. They pass
    through in order and are never held together.
    """
    rows = _turns(turns, id_col).unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True)
    order = [*_order("conv_id")[:1], F.col("audit").isNull(), *_order("conv_id")[1:]]
    kind = rows.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")
            .mapInArrow(_edited, f"conv_id {kind}, position long, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest, kind = None, None, None
    for batch in batches:
        out, kind = [], batch["conv_id"].type
        for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 0:
                if digest:
                    out.append((now, digest.hexdigest()))
                now, digest = conv, hashlib.sha256()
            digest.update(("\n" * (position > 0) + f"{role}:{text}").encode())
        ids, found = list(zip(*out)) or [(), ()]
        yield pa.record_batch([pa.array(ids, kind), pa.array(found, pa.string())], names=["conv_id", "sha256"])
    if digest:
        yield pa.record_batch([pa.array([now], kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``sha256`` of each conversation written as ``role:text`` lines, from the output of :func:`repaired_turns` as it stands."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {kind}, sha256 string")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """The output of :func:`find_repairs` with ``repaired_sha256``, a digest of each repaired conversation."""
    repairs = stored(find_repairs(turns, conversations, id_col), "repairs")
    digests = conversation_digests(repaired_turns(turns, repairs, id_col))
    return repairs.join(digests, "conv_id", "left").select(
        *repairs.columns, F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
