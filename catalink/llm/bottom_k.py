"""Bottom-k sketches of five-word shingles as document fingerprints.

A fingerprint keeps the ``SIZE`` smallest hashes of a text's shingles. The
fingerprint of several parts together is the smallest hashes of the parts'
fingerprints, and two fingerprints tell how much their texts resemble each
other, how much of one the other contains, and how many distinct shingles a
text has, all without the texts.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa

from catalink.llm.text_arrays import byte_slices, shingles, words

SIZE = 256
_RANGE = 2.0**32


def sketch_texts(texts: pa.Array) -> list[np.ndarray]:
    """The sketch of each text: ascending hashes (uint32), none for a text without words."""
    out: list[np.ndarray] = []
    for _, data, offsets in byte_slices(texts):
        hashes, _, firsts = words(data, offsets)
        grams, starts = shingles(hashes, firsts)
        grams = (grams >> np.uint64(32)).astype(np.uint32)
        out += [np.unique(grams[a:b])[:SIZE] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    return out


def merge(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of all parts together."""
    return np.unique(np.concatenate(sketches))[:SIZE]


def distinct_shingles(sketch: np.ndarray) -> float:
    """Exact below ``SIZE`` shingles, else an estimate."""
    return float(len(sketch)) if len(sketch) < SIZE else (SIZE - 1) * _RANGE / (float(sketch[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; 1 for two texts without words, 0 for one."""
    both = merge(a, b)
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(both, a, True), b, True)) / len(both)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b) * distinct_shingles(merge(a, b)) / distinct_shingles(a))


def to_string(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def from_string(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")
