"""Fill-in-the-middle training texts: a span from within a text moves to its end.

A text is cut twice, into prefix, middle and suffix, and written as prefix,
suffix, middle or as suffix, prefix, middle, each piece behind its marker. A
checksum of seed and id decides on cuts and form, so a rerun gives the same.

Texts are cut as UTF-8 bytes. A sparse index of the characters that take more
than one byte, their positions and excess bytes, converts positions between bytes
and characters by binary search. ASCII, most of a text, costs the index nothing.
"""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.text_arrays import WHITE, byte_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
#: Of all texts, the percentage that is rearranged; of these, the percentage with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80

_ADDED = "n long, form string, prefix_chars long, middle_chars long, output string"


class ExceptionIndex:
    """Positions in UTF-8 bytes and in characters, from the characters longer than a byte."""

    def __init__(self, data: np.ndarray):
        self.in_bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.in_bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.in_chars = self.in_bytes - self.excess[:-1]

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.in_bytes, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        return at + self.excess[np.searchsorted(self.in_chars, at)]


def _choices(seed: int, ids: list) -> np.ndarray:
    """Four numbers below 2**32 for each id."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


class _Units:
    """Where the pieces that a text may be cut between end, for texts laid end to end.

    A piece is a word with the white space before it, or the white space at a text's end.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        white = WHITE[data]
        closes = np.concatenate([white[1:], [True]])[: len(data)]
        closes[offsets[1:][offsets[1:] > 0] - 1] = True
        self.ends = np.flatnonzero(~white & closes) + 1
        self.first = np.searchsorted(self.ends, offsets[:-1], "right")
        words = np.searchsorted(self.ends, offsets[1:], "right") - self.first
        last = np.where(words > 0, np.append(self.ends, 0)[self.first + words - 1], offsets[:-1])
        self.count = words + (last < offsets[1:])
        self.words, self.offsets = words, offsets

    def end_of(self, k: np.ndarray) -> np.ndarray:
        """The byte after each text's ``k``-th piece; its beginning for 0."""
        inner = np.append(self.ends, 0)[np.clip(self.first + k - 1, 0, len(self.ends))]
        return np.where(k == 0, self.offsets[:-1], np.where(k > self.words, self.offsets[1:], inner))


def _rearranged(data: np.ndarray, offsets: np.ndarray, ids: list, seed: int, by_word: bool, rate: int, suffix_first: int) -> list[pa.Array]:
    h = _choices(seed, ids)
    index = ExceptionIndex(data)
    begins = index.to_chars(offsets)
    units = _Units(data, offsets)
    n = units.count if by_word else np.diff(begins)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    a, b = (units.end_of(k) if by_word else index.to_bytes(begins[:-1] + k) for k in cuts.T)
    chars = np.diff(np.stack([begins[:-1], index.to_chars(a), index.to_chars(b)]), axis=0)
    held, forms, outputs = data.tobytes(), [], []
    for k, (start, one, two, stop) in enumerate(zip(offsets[:-1].tolist(), a.tolist(), b.tolist(), offsets[1:].tolist(), strict=True)):
        text = held[start:stop]
        if not text or h[k, 2] % 100 >= rate or any(m in text for m in MARKERS):
            forms.append("plain")
            outputs.append(text)
            continue
        prefix, middle, suffix = held[start:one], held[one:two], held[two:stop]
        spm = h[k, 3] % 100 < suffix_first
        forms.append("spm" if spm else "psm")
        outputs.append(b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle) if spm else (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)))
    plain = np.array(forms) == "plain"
    return [
        pa.array(n, pa.int64()), pa.array(forms, pa.string()), pa.array(chars[0], pa.int64(), mask=plain), pa.array(chars[1], pa.int64(), mask=plain),
        pa.array(outputs, pa.binary()).cast(pa.string()),
    ]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, unit: str = "word",
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` counts the pieces that a cut may fall between: words with the white
    space before them, or characters if ``unit`` is ``"character"``. ``form`` is
    ``psm`` or ``spm`` for the order of the pieces in ``output``, or ``plain``
    for an unchanged text: an empty one, one that holds a marker, or one that
    chance leaves alone. Lengths count characters and are null for ``plain``.

    Null texts count as empty and a null id as an empty one. Repeated rows get
    equal results. Columns of ``docs`` with the names of added ones are replaced.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unknown unit {unit!r}; use 'word' or 'character'")
    added = dict(part.split() for part in _ADDED.split(", "))
    names = docs.columns
    kept = [k for k, c in enumerate(names) if c not in added]

    def run(batches):
        for batch in batches:
            ids = batch.column(names.index(id_col)).to_pylist()
            for at, data, offsets in byte_slices(batch.column(names.index(text_col))):
                size = len(offsets) - 1
                new = _rearranged(data, offsets, ids[at : at + size], seed, unit == "word", rearranged, suffix_first)
                yield pa.record_batch([*(batch.column(k).slice(at, size) for k in kept), *new], [*(names[k] for k in kept), *added])

    schema = docs.select(*(names[k] for k in kept)).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(run, schema)


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # a rearranged text holds no marker itself, so the markers in the output are those put there
    pieces = F.split(output, "<[PSM]>")
    psm = F.concat(pieces[1], pieces[3], pieces[2])
    spm = F.concat(pieces[2], pieces[3], pieces[1])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
