"""Token ids of whole texts, encoding each distinct word once.

Byte-pair encoding is slow next to everything else a job does with a text, and
a corpus repeats its words. Texts are therefore cut into pieces, mostly a word
with the space before it; each distinct piece is encoded once per Python
worker, and numpy joins the pieces' ids.

The ids are those of encoding each text whole. Cuts lie only where tokenizers
that split words first never join characters: before the last blank of a run,
around a single line feed, and between an ASCII letter and a punctuation mark
other than an apostrophe. Texts with runs of white space are encoded whole.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.text_arrays import PUNCTUATION, WHITE, byte_slices, byte_values, span_hashes

#: Distinct words a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_500_000

_ENCODERS: dict[str, "WordEncoder"] = {}

_VALUES = byte_values(np.zeros(256, bool), fold_case=False)
_LETTER = np.isin(np.arange(256), [c for c in range(128) if chr(c).isalpha()])
_MARK = PUNCTUATION & (np.arange(256) != ord("'"))
#: First bytes of white space beyond ASCII: U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000.
_WIDE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def _cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces begin, and which texts must be encoded whole."""
    white = WHITE[data]
    cut = data == 0x20
    cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    feed = np.flatnonzero(data == 0x0A)
    cut[feed] = True
    cut[feed[feed + 1 < len(data)] + 1] = True
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    odd = np.flatnonzero(white[1:] & white[:-1])
    wide = np.flatnonzero(_WIDE[data[:-1]])
    if len(wide):
        a, b = data[wide], data[wide + 1]
        c = data[np.minimum(wide + 2, len(data) - 1)]
        blank = (a == 0xC2) & ((b == 0x85) | (b == 0xA0)) | (a == 0xE1) & (b == 0x9A) | (a == 0xE3) & (b == 0x80) & (c == 0x80)
        blank |= (a == 0xE2) & ((b == 0x81) | (b == 0x80) & ((c <= 0x8A) | (c >= 0xA8)))
        odd = np.concatenate([odd, wide[blank]])
    whole = np.zeros(len(offsets) - 1, bool)
    whole[np.searchsorted(offsets, odd, "right") - 1] = True
    return np.flatnonzero(cut), whole


class WordEncoder:
    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # sorted hashes of the remembered pieces
        self.code = np.empty(0, np.int64)  # the number of each
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encode = self.tokenizer.encode_batch_fast
        found = [e.ids for at in range(0, len(pieces), 5000) for e in encode(pieces[at : at + 5000], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        codes = np.arange(len(pieces)) + len(self.starts) - 1
        self.ids = np.concatenate([self.ids, flat])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known, self.code = known[order], np.concatenate([self.code, codes])[order]

    def _codes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of each piece, after learning those that are new."""
        which, hashes = pd.factorize(span_hashes(_VALUES[data], starts))
        at = np.searchsorted(self.known, hashes)
        at[at == len(self.known)] = 0
        new = np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            first = np.full(len(hashes), len(which))
            np.minimum.at(first, which, np.arange(len(which)))
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
            at = np.searchsorted(self.known, hashes)
        return self.code[at][which]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids (uint32) of each text."""
        out: list[np.ndarray] = []
        for first, data, offsets in byte_slices(texts):
            if len(self.known) > REMEMBERED_WORDS:
                self.forget()
            if not len(data):
                out += [np.empty(0, np.uint32)] * (len(offsets) - 1)
                continue
            starts, whole = _cuts(data, offsets)
            # pieces of texts that are encoded whole aren't looked up
            kept = starts[~whole[np.searchsorted(offsets, starts, "right") - 1]] if whole.any() else starts
            ids, ends = self._join(data, starts, kept)
            bounds = ends[np.searchsorted(kept, offsets)]
            parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            for k in np.flatnonzero(whole).tolist():
                text = data[offsets[k] : offsets[k + 1]].tobytes().decode()
                parts[k] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            out += parts
        return out

    def _join(self, data: np.ndarray, starts: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the kept pieces end to end, and where each piece's begin."""
        if not len(kept):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        codes = self._codes(data, starts) if len(kept) == len(starts) else self._codes(data, starts)[np.searchsorted(starts, kept)]
        begin = self.starts[codes]
        lengths = self.starts[codes + 1] - begin
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.repeat(begin - ends[:-1], lengths) + np.arange(ends[-1])], ends


def encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder for the tokenizer, kept between tasks."""
    if tokenizer_json not in _ENCODERS:
        _ENCODERS[tokenizer_json] = WordEncoder(tokenizer_json)
    return _ENCODERS[tokenizer_json]


def binary_array(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.tobytes() for p in parts], pa.binary())


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` per row of ``docs``, in the order of its partitions.

    ``ids`` holds the text's token ids and then ``end_id`` as little-endian
    unsigned 32-bit integers. A null text counts as empty. Repeated rows stay,
    null ids stay null, and other columns are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<u4")

    def run(batches):
        enc = encoder(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.concatenate([x, end]) for x in enc.encode(part.column(1))]
                yield pa.record_batch([part.column(0), binary_array(ids)], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")
