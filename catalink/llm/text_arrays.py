"""Words of many texts as numpy arrays of 64-bit hashes.

Functions here take the UTF-8 bytes of a batch of texts laid end to end and
hash all their words at once, so a task handles text at numpy's speed and
never makes a Python string for each word.

A word's hash is a polynomial of its bytes modulo 2**64, mixed. It doesn't
depend on where the word lies, on the batch or on the machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one go, so that the arrays stay in the processor's cache.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses
_power = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)

WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.isin(np.arange(256), [c for c in range(0x21, 0x7F) if not chr(c).isalnum()])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, grown on demand."""
    global _power, _inverse
    if len(_power) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("_power", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _power[:n], _inverse[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of ``values`` (unsigned 64-bit, zeros don't count) from each start to the next."""
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _powers(len(values))
    return mix(np.add.reduceat(values * power, starts) * inverse[starts])


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text's number, bytes, offsets)`` for runs of texts of about ``limit`` bytes.

    Null texts count as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at]
        at = stop


def byte_values(separators: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Table from byte to hashed value: separators count nothing, A-Z as a-z if ``fold_case``."""
    table = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        table[65:91] += np.uint64(32)
    table[separators] = 0
    return table


WORDS = byte_values(WHITE)


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, starts, firsts)`` of the words of texts laid end to end.

    Words are runs of bytes whose value in ``table`` isn't zero; none runs from
    one text into the next. ``firsts`` has, for each text and the end, the
    number of its first word.
    """
    values = table[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return span_hashes(values, starts), starts, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, firsts)`` of every run of ``size`` words within a text.

    A text with fewer words, but at least one, has one shingle of them all.
    """
    counts = np.diff(firsts)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(text):
        return np.empty(0, np.uint64), np.zeros(len(firsts), np.int64)
    padded = np.concatenate([hashes, np.zeros(size - 1, np.uint64)])
    place = np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    ends = firsts[1:][text]
    for k in range(size):
        total += np.where(place + k < ends, padded[k : k + len(hashes)], 0) * np.uint64(pow(_BASE, k + 1, 1 << 64))
    kept = (place + size <= ends) | (place == firsts[:-1][text])
    return mix(total[kept]), np.concatenate([[0], np.cumsum(np.bincount(text[kept], minlength=len(counts)))])
