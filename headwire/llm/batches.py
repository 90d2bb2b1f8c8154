"""Words and word n-grams of whole Arrow batches of text, as numpy arrays.

Everything works on UTF-8 bytes.  A batch is cut into pieces of about one
megabyte (a longer text is a piece of its own), so memory depends on the
longest text and not on how many rows Spark puts in a batch.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: Each byte, with A-Z lower-cased.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: True for ASCII white space, which ends a word.
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with the bytes of their texts and the bounds of each text in them; NULL is empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, side="right")) - 1)
        yield batch.slice(at, end - at), data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text (and the end) the number of words before it."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, bounds)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    out = np.ones((2, size), np.uint64)
    out[0, 1:], out[1, 1:] = base, pow(base, -1, 1 << 64)
    np.multiply.accumulate(out, axis=1, out=out)
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_keys(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of ``values[start:end]`` for each span, from one running sum."""
    power, inverse = _powers(1 << (len(values) + 1).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingles(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each text's ``n``-word shingles, and for each text the number of shingles before it.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of
    fewer than ``n`` words has one shingle, its whole sequence; a text
    without words has none.
    """
    starts, ends, first = words(data, bounds, SPACE)
    keys = span_keys(LOWER[data], starts, ends)
    last = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(keys))
    whole = (at + n <= last) | (at == np.repeat(first[:-1], np.diff(first)))
    at = at[whole]
    return span_keys(keys, at, np.minimum(at + n, last[whole])), np.searchsorted(at, first)


def by_piece(column: str, schema: str, rows: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that calls ``rows(piece, data, bounds)`` and returns the columns it gives."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for piece, data, bounds in pieces(batch, column):
                yield pa.RecordBatch.from_arrays(rows(piece, data, bounds), names=names)

    return run
