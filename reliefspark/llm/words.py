"""Words of whole texts as 64-bit hashes, computed with numpy over many texts at once.

A word is a maximal run of bytes other than the six ASCII white-space characters,
after lower-casing A-Z. Equal words have equal hashes in every process and session.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A-Z and turns the ASCII white-space characters into blanks.
_FOLD = bytes(32 if b in b" \t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: As `_FOLD`, but keeps the case.
_BLANKS = bytes(32 if b in b" \t\n\v\f\r" else b for b in range(256))
_RNG = np.random.Generator(np.random.PCG64(20))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer inputs come."""

    up = _powers(_BASE, 1)
    down = _powers(_INVERSE, 1)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


def fold(text: str | None) -> bytes:
    """UTF-8 of a text with A-Z in lower case and white space as blanks; null is empty."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(prefix, down) such that bytes [a, b) hash to (prefix[b] - prefix[a]) * down[a]."""
    up, down = _Powers.upto(len(data) + 1)
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=prefix[1:])
    return prefix, down


def word_hashes(texts: Iterable[str | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    return placed_words(texts, lower)[3:]


def placed_words(texts: Iterable[str | None], lower: bool = True) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 of all texts, where each word starts and ends in it, and what `word_hashes` gives."""
    table = _FOLD if lower else _BLANKS
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    joined = b" ".join(parts).translate(table)
    data = np.frombuffer(joined, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = data != 32
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    prefix, down = prefix_hashes(data)
    hashes = mix((prefix[ends] - prefix[starts]) * down[starts])
    text_ends = np.cumsum(sizes + 1)
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return joined, starts, ends, hashes, counts


def small_batches(batches: Iterable[pa.RecordBatch], text: int = 1,
                  max_bytes: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold at most `max_bytes`, or are one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end
