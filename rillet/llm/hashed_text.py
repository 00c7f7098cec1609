"""Hashes of the words and character runs of many texts at once.

Texts are handled as one array of UTF-8 bytes, so all steps are numpy
operations over the whole batch.  Hashes are taken modulo 2**64.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Arrays made for a slice of a batch are some 50 times this size.
SLICE_BYTES = 2 << 20
#: Bytes that are summed up at once for hashes.
BLOCK_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, end of each text) for runs of texts of about SLICE_BYTES.

    Every text is followed by a blank; null texts are empty."""
    texts = texts.cast(pa.large_string())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 1)
    empty, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        some = pc.binary_join_element_wise(pc.fill_null(texts.slice(first, last - first), ""), empty, blank)
        yield np.frombuffer(some.buffers()[2], np.uint8)[:ends[last - 1] - before], ends[first:last] - before
        first = last


def is_blank(data: np.ndarray) -> np.ndarray:
    return _BLANK[data]


def word_spans(data: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that aren't ``blank``."""
    edges = np.flatnonzero(np.diff(blank[data], prepend=True, append=True))
    return edges[::2], edges[1::2]


@functools.lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _sums_before(data: np.ndarray, places: list[np.ndarray]) -> list[np.ndarray]:
    """For each of ``places``, in ascending order, the sum of all bytes before it,
    each times the power of _BASE that belongs to its position."""
    found = [np.empty(len(p), np.uint64) for p in places]
    scales = _powers(pow(_BASE, BLOCK_BYTES, 1 << 64), len(data) // BLOCK_BYTES + 1)
    before = np.uint64(0)
    for block, scale in enumerate(scales):
        first = block * BLOCK_BYTES
        some = data[first:first + BLOCK_BYTES]
        sums = np.zeros(len(some) + 1, np.uint64)
        np.add(some, np.uint64(1), out=sums[1:])
        sums[1:] *= _powers(_BASE, BLOCK_BYTES)[:len(some)]
        np.cumsum(sums, out=sums)
        sums *= scale
        sums += before
        before = sums[-1]
        for place, out in zip(places, found):
            here = slice(*np.searchsorted(place, (first, first + BLOCK_BYTES)))
            out[here] = sums[place[here] - first]
    return found


def span_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """For each of ``ends``, a hash of the bytes of each span from ``starts`` on;
    equal spans have equal hashes, wherever they stand.  Starts and ends ascend."""
    before, *upto = _sums_before(data, [starts, *ends])
    back = _powers(_INVERSE, BLOCK_BYTES)[starts % BLOCK_BYTES]
    back *= _powers(pow(_INVERSE, BLOCK_BYTES, 1 << 64), len(data) // BLOCK_BYTES + 1)[starts // BLOCK_BYTES]
    return [mixed((sums - before) * back + (end - starts).astype(np.uint64)) for end, sums in zip(ends, upto)]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences of ``hashes`` over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def keep_rows(docs: DataFrame, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is ``wanted``, with all their columns and no shuffle."""
    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted(batch.column("text"))))

    return docs.mapInArrow(kept, docs.schema)
