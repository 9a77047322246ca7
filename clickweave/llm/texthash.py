"""Word and n-gram hashing of whole Arrow text columns, without a loop over words.

Words are runs of bytes other than the six ASCII white-space characters. All
functions take the text column as Arrow hands it over (one buffer of UTF-8
bytes and the offsets of its rows), so their cost per byte is a few passes of
compiled code and their memory a small multiple of one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SPACES = b" \t\n\v\f\r"
_MULT = np.uint64(0x9E3779B97F4A7C15)
_LANES = 32

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
NOT_SPACE = ~_SPACE
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, or of one longer row."""
    for batch in batches:
        if batch.num_rows:
            ends = text_buffer(batch[column])[1]
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
                yield batch.slice(at, to - at)
                at = to


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows and the offset of each row in them (null: empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]: offsets[-1]] if len(offsets) else raw, offsets - offsets[0]


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """A copy with A-Z as a-z; other letters stay."""
    return _LOWER[raw]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(raw: np.ndarray, offsets: np.ndarray,
                inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row.

    ``inside`` says for each of the 256 bytes whether it belongs to words.
    """
    inner = inside[raw]
    first, last = inner.copy(), inner.copy()
    if len(raw):
        first[1:] &= ~inner[:-1]
        last[:-1] &= ~inner[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(raw))]
        first[cuts] |= inner[cuts]
        last[cuts - 1] |= inner[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight bytes at a time."""
    lengths = ends - starts
    out = mix(lengths.astype(np.uint64) + _MULT)
    if not len(starts):
        return out
    padded = np.zeros(len(raw) + 8, dtype=np.uint8)
    padded[: len(raw)] = raw
    eight = np.ndarray((len(raw) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    live = np.arange(len(starts))
    for lane in range(_LANES):
        left = lengths[live] - 8 * lane
        live, left = live[left > 0], left[left > 0]
        if not len(live):
            return out
        unused = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        part = (eight[starts[live] + 8 * lane] << unused) >> unused
        out[live] = mix((out[live] ^ part) * _MULT + np.uint64(lane))
    for i in live[lengths[live] > 8 * _LANES]:
        out[i] = xxhash.xxh64_intdigest(raw[starts[i]: ends[i]].tobytes())
    return out


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of ``width`` words.

    Words are compared with A-Z lower-cased. A row of fewer words has its
    whole sequence as the only member; a row without words has none.
    """
    raw, offsets = text_buffer(texts)
    raw = lower_ascii(raw)
    starts, ends, first = word_bounds(raw, offsets)
    words = span_hashes(raw, starts, ends)
    runs = words
    for k in range(1, width):
        runs = mix(runs[: len(words) - k] * _MULT + words[k:]) if len(words) > k else runs[:0]
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            got = np.sort(runs[a: b - width + 1])
            out.append(got[np.concatenate(([True], got[1:] != got[:-1]))])
        elif b > a:
            whole = words[a: a + 1]
            for k in range(a + 1, b):
                whole = mix(whole * _MULT + words[k: k + 1])
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(words[:0])
    return out
