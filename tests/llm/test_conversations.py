"""Conversation repair against a search over all edits, on conversations made up for these tests."""

import hashlib
import random
from heapq import heappop, heappush

import pytest

from clickweave.llm import conversations as cv


def _search(turns):
    """The cheapest edits by best-first search: (cost, audit, lines) over (turns done, place in the pattern)."""
    agenda, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, place, lines = heappop(agenda)
        if i == len(turns) and place in (0, 3):
            return cost, audit, "\n".join(lines)
        if (i, place) in done:
            continue
        done.add((i, place))
        for (p, initial), q in cv.NEXT.items():
            if p != place:
                continue
            name = cv.ROLES.get(initial)
            if name:
                heappush(agenda, (cost + 3, audit + "I", i, q, (*lines, f"{name}:")))
            if i < len(turns) and turns[i][2] not in ("blank", "duplicate"):
                role, text, fault = turns[i]
                more = 3 * (fault == "truncated")
                if role[:1] == initial:
                    heappush(agenda, (cost + more, audit + "K", i + 1, q, (*lines, f"{role}:{text}")))
                elif name:
                    heappush(agenda, (cost + 3 + more, audit + "R", i + 1, q, (*lines, f"{name}:{text}")))
        if i < len(turns):
            heappush(agenda, (cost + 4, audit + "D", i + 1, place, lines))


def _plain(rows):
    """The expected report of one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0), r if r is not None else " ", x if x is not None else " ") for t, r, x in rows)
    seen, turns, count = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        count[fault] += 1
        turns.append((role, text, fault))
    known = {t for (given, t), _, _ in rows if given}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = _search(turns)
    return (gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit,
            hashlib.sha256(lines.encode()).hexdigest())


def _made_up(rng, size):
    return [(rng.choice([None, *range(100)]) if rng.random() < 0.1 else i, rng.choice(["user", "assistant", "system", "tool", None]
             if rng.random() < 0.3 else [["user", "assistant"][i % 2]]), f"{i}" + rng.choice([".", "!", "", " \n", "? "])
             if rng.random() < 0.8 else rng.choice(["", None, "same.", "\t"])) for i in range(size)]


def test_repairs_match_a_search(spark):
    rng = random.Random(5)
    made = {i: _made_up(rng, rng.choice([1, 2, 3, 5, 8, 30])) for i in range(150)}
    # Turns without a number, or of one number, have no order of their own but for equal ones; keep one of each.
    for i, rows in made.items():
        made[i] = list({r[0]: r for r in rows}.values())
        made[i] += [r for r in made[i] if rng.random() < 0.1]
    rows = [(i, *r, 1) for i, own in made.items() for r in own]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int").repartition(7)
    ids = spark.createDataFrame([(i, "x") for i in [*made, *made, 999]], "conv_id long, role string")
    got = {r.conv_id: tuple(r)[1:] for r in cv.repair_conversations(turns, ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {i: _plain(own) for i, own in made.items()}


def test_one_long_conversation_is_parsed_in_spans(spark):
    rng = random.Random(6)
    own = [(i, ["user", "assistant"][i % 2] if rng.random() < 0.9 else "tool", f"{i // 2 if i % 9 else 0}.") for i in range(3000)]
    turns = spark.createDataFrame([(7, *r) for r in own], "conv_id long, turn long, role string, text string").repartition(8)
    (got,) = cv.repair_conversations(turns).collect()
    assert tuple(got)[1:] == _plain(own)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert cv.repair_conversations(none).count() == 0


@pytest.mark.parametrize("turns, repair", [
    ("", (0, "")), ("ua", (0, "KK")), ("sua", (0, "KKK")), ("uA", (3, "KK")), ("u", (3, "KI")),
    ("x", (4, "D")), ("s", (4, "D"))])
def test_small_repairs(turns, repair):
    assert cv.cheapest_repair(turns) == repair
