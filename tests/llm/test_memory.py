"""Python processes that Spark keeps for later tasks hold no memory that is free."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from clickweave.llm import jaccard_join, memory


def _held_mb() -> float:
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def test_freed_memory_goes_back_to_the_system():
    last = []

    @memory.tidy
    def run(sizes):
        for n in sizes:
            blocks = [np.ones(512) for _ in range(n)]
            last.append(blocks[-1])  # the end of the heap stays in use, so it does not shrink by itself
            yield len(blocks)

    before = _held_mb()
    assert list(run(iter([25_000]))) == [25_000]
    assert _held_mb() - before < 30


@pytest.mark.parametrize("run", [
    lambda rows: jaccard_join._set_rows(rows, width=3, percent=90), lambda rows: jaccard_join._gram_parts(rows, width=3)])
def test_similarity_steps_free_their_memory_once_at_the_end(run, monkeypatch):
    freed = []
    monkeypatch.setattr(memory, "free_unused", lambda: freed.append(True))
    rows = pa.record_batch([pa.array([1, 2]), pa.array(["a b c d", None])], names=["doc_id", "text"])
    out = run(iter([rows, rows]))
    next(out)
    assert not freed
    assert len(list(out)) == 1 and len(freed) == 1
