"""Memory of the Python processes that run Arrow functions."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def free_unused() -> None:
    """Gives memory that this process has freed back to the system, where its allocators can."""
    pa.default_memory_pool().release_unused()
    if sys.platform.startswith("linux"):
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it, musl does not
        if trim:
            trim(0)


def tidy(run: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """``run``, a function for ``mapInArrow``, that leaves no freed memory behind in its process.

    Spark keeps the processes for later tasks, up to one for each Python step
    of each task that runs at a time. What they hold counts as the
    executor's memory even while they wait and others work.
    """
    @wraps(run)
    def tidied(*args, **options) -> Iterator:
        try:
            yield from run(*args, **options)
        finally:
            free_unused()

    return tidied
