"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, and what the lines around it
look like, speaks for one or the other, and a line tends to be like the line
before it. Forward-backward gives each line's probability of being good; their
mean, weighted by length, is the document's quality, mapped to the probability of
its label. Words, languages and sources play no part.

The model learns from a bounded sample of labelled documents, whose lines all
take the document's label. It has a few dozen weights and goes to the tasks as
it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.text_arrays import PUNCTUATION, WHITE, byte_slices, byte_values, words

#: Labelled documents that the model learns from, the same ones in every run.
TRAINING_DOCUMENTS = 4000
#: Training cuts longer documents into sequences of so many lines.
TRAINING_LINES = 64

_BYTES = np.arange(256)
_KINDS = [
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, [ord(c) for c in ".,;:'?-"]),
    PUNCTUATION & ~np.isin(_BYTES, [ord(c) for c in ".,;:'?-"]),
    WHITE,
]
_LINE_ENDS = np.where(_BYTES == 0x0A, 0, 1)
_WORDS = byte_values(WHITE | PUNCTUATION)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, lengths, firsts)``: a row for each line, and where each text's lines begin.

    A text without any character has one line of length 0.
    """
    parts, sizes, counts = [], [], []
    for _, data, offsets in byte_slices(texts):
        data, offsets = np.insert(data, offsets[1:], 0x0A), offsets + np.arange(len(offsets))  # an end for each last line
        ends = np.flatnonzero(data == 0x0A)
        starts = np.concatenate([[0], ends[:-1] + 1])
        size = ends - starts
        share = [np.add.reduceat(kind[data].astype(np.int64), starts) / np.maximum(size, 1) for kind in _KINDS]
        hashes, at, _ = words(data, offsets, _WORDS)
        line = np.searchsorted(ends, at)
        n = np.bincount(line, minlength=len(ends))
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
        order = np.lexsort((hashes, line))
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (line[order][1:] == line[order][:-1])
        repeated = [np.bincount(x, weights=w, minlength=len(ends)) / np.maximum(n, 1) for x, w in ((line, same), (line[order], again))]
        parts.append(np.stack([*share, *repeated, np.log1p(size), np.log1p(n), size / (n + 1.0) / 10], 1))
        sizes.append(size)
        counts.append(np.bincount(np.searchsorted(offsets[1:], ends, "right"), minlength=len(offsets) - 1))
    if not parts:
        return np.empty((0, len(_KINDS) + 5)), np.empty(0, np.int64), np.zeros(1, np.int64)
    return np.concatenate(parts), np.concatenate(sizes), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def with_neighbours(x: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it, and a constant."""
    before, after = np.roll(x, 1, 0), np.roll(x, -1, 0)
    before[firsts[:-1]] = x[firsts[:-1]]
    after[firsts[1:] - 1] = x[firsts[1:] - 1]
    return np.concatenate([x, before, after, np.ones((len(x), 1))], 1)


def forward_backward(odds: np.ndarray, firsts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(chances, pairs)``: each line's probability of state 1, and the expected moves between states.

    ``odds`` is the log-odds of state 1 for each line by itself, ``moves`` the
    log-weights of the four moves. Sequences are computed side by side.
    """
    length = np.diff(firsts)
    order = np.argsort(-length, kind="stable")
    begin, length = firsts[:-1][order], length[order]
    own = np.stack([np.ones(len(odds)), np.exp(np.clip(odds, -30, 30))], 1)
    own /= own.sum(1, keepdims=True)
    step, pairs = np.exp(moves), np.zeros((2, 2))
    ahead, back = own.copy(), np.ones_like(own)
    longest = int(length[0]) if len(length) else 0
    live = np.searchsorted(-length, -np.arange(longest + 1), "left")  # sequences with more than t lines
    for t in range(1, longest):
        at = begin[: live[t]] + t
        a = (ahead[at - 1] @ step) * own[at]
        ahead[at] = a / a.sum(1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = begin[: live[t]] + t
        b = (own[at] * back[at]) @ step.T
        joint = ahead[at - 1][:, :, None] * step * (own[at] * back[at])[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        back[at - 1] = b / b.sum(1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(1), pairs


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 1e-2 * w
        w += np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-2 * np.eye(len(w)), slope)
    return w


@dataclass
class LineModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    fit: np.ndarray

    def chances(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x, sizes, firsts = line_features(texts)
        odds = with_neighbours((x - self.mean) / self.spread, firsts) @ self.weights if len(x) else np.empty(0)
        return forward_backward(odds, firsts, self.moves)[0], sizes, firsts

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text's label is 1."""
        chances, sizes, firsts = self.chances(texts)
        return 1 / (1 + np.exp(-np.clip(_summary(chances, sizes, firsts) @ self.fit, -30, 30)))


def _summary(chances: np.ndarray, sizes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    if not len(chances):
        return np.empty((0, 2))
    weight = sizes + 1.0
    mean = np.add.reduceat(chances * weight, firsts[:-1]) / np.add.reduceat(weight, firsts[:-1])
    return np.stack([mean - 0.5, np.ones(len(mean))], 1)


def learn(texts: pa.Array, labels: np.ndarray, rounds: int = 60) -> LineModel:
    x, sizes, firsts = line_features(texts)
    mean, spread = x.mean(0), x.std(0) + 1e-6
    x = with_neighbours((x - mean) / spread, firsts)
    y = np.repeat(labels, np.diff(firsts)).astype(float)
    cut = np.concatenate([np.arange(a, b, TRAINING_LINES) for a, b in zip(firsts[:-1], firsts[1:], strict=True)] + [firsts[-1:]])
    weights, moves = _logistic(x, y), np.zeros((2, 2))
    state = y[cut[:-1]].astype(int)
    seen = np.zeros((2, 2))
    np.add.at(seen, (state, state), np.diff(cut) - 1)  # a document's lines share its label
    total, rate = np.zeros(x.shape[1]), 0.3
    square, square_moves = np.full(x.shape[1], 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        chances, pairs = forward_backward(x @ weights, cut, moves)
        total = (x.T @ (y - chances)) / len(y) - 1e-3 * weights
        change = (seen - pairs) / len(y) - 1e-2 * moves
        square, square_moves = square + total**2, square_moves + change**2
        weights, moves = weights + rate * total / np.sqrt(square), moves + rate * change / np.sqrt(square_moves)
    chances, _ = forward_backward(x @ weights, firsts, moves)
    return LineModel(mean, spread, weights, moves, _logistic(_summary(chances, sizes, firsts), labels.astype(float)))


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel | None:
    """A model from the texts of ``docs (doc_id, text)`` that ``labels (doc_id, quality)`` covers.

    Labels other than 0 and 1, null ids and ids without a document are left
    aside; of repeated ids one row counts. None if nothing is left.
    """
    usable = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").dropDuplicates(["doc_id"])
    known = docs.select("doc_id").join(usable, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "quality").toArrow().combine_chunks()
    if not sample.num_rows:
        return None
    return learn(sample["text"].combine_chunks(), sample["quality"].to_numpy())


def add_quality(docs: DataFrame, model: LineModel | None, score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in ``score_col``, replacing a column of that name.

    Every row stays. Null texts count as empty, which the model scores like any
    other text. Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(0.5))
    out = docs.withColumn(score_col, F.lit(0.0))
    text, score, names = docs.columns.index("text"), out.columns.index(score_col), out.columns

    def run(batches):
        for batch in batches:
            found = [model.quality(batch.column(text).slice(at, 2000)) for at in range(0, batch.num_rows, 2000)]
            columns = batch.columns
            columns[score] = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.record_batch(columns, names)

    return out.mapInArrow(run, out.schema)
