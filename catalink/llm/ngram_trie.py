"""Text scores from a word trigram model, kept as Elias-Fano tries.

The model gives every word, and the end of a text, a probability from the two
words before it. Counts are smoothed by discounts that grow with the count,
interpolated with the next shorter context and at last with the word's own
frequency, so every text has a probability.

What the model knows grows with the corpus, so it is built in blocks. A word and
all that follows it belong to one block. Each task turns its texts into messages,
one for each block that they touch: all words of the block with their neighbours.
A block builds its trie from the words of training texts, scores all words that it
got, and returns sums for each text. Texts themselves are never shuffled.

A very frequent word is dealt into classes by the word before it, or by document
where the pair is very frequent too. No class sees all that follows such a word or
pair, so this is counted beforehand, and every block with a class of the word gets
the counts. Scores are therefore the same however many classes there are.

In a trie, a word points to its successors and to the words before it, and each of
these to the successors of the pair. Pointers only rise, so an Elias-Fano sequence
holds them in few bits. What follows a pair also follows its second word; it is
stored as its place among that word's successors and searched for there.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.text_arrays import byte_slices, mix, words
from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir

#: What counts of 1, 2 and more lose to shorter contexts; prose gives about these values.
DISCOUNTS = np.array([0.0, 0.8, 1.5, 2.0])
#: Most words whose own frequency every task knows; rarer ones share their average.
KNOWN_WORDS = 1_000_000
#: Words of text in a block, and most occurrences of a word in a class.
BLOCK_TOKENS, CLASS_TOKENS = 2_000_000, 1_000_000
#: Words and texts that a task gathers before it sends messages.
PIECE_TOKENS, PIECE_TEXTS = 2_500_000, 32_000

_NONE = np.empty(0, np.uint64)
_END = np.uint64(1)
_LOW = np.uint64(0xFFFFFFFF)
_TAUGHT = 1 << 15

_MESSAGE = "block long, piece long, words binary, runs binary, before binary, after binary, texts binary, about binary"
_SUMS = "piece long, texts binary, base binary, known binary, score binary, about binary"
#: The piece of messages that hold counts, and how many bytes of these a task gathers.
_COUNTS, COUNT_BYTES = -1, 32_000_000
#: Words scored in one go.
SCORED_WORDS = 250_000


class EliasFano:
    """A rising sequence of whole numbers: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        top = int(values[-1]) if n else 0
        self.low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if self.low_bits <= np.dtype(t).itemsize * 8)
        self.low = (values & ((1 << self.low_bits) - 1)).astype(width) if self.low_bits else None
        ones = np.zeros((top >> self.low_bits) + n + 64 & ~63, bool)
        ones[(values >> self.low_bits) + np.arange(n)] = True
        self.high = np.packbits(ones, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, "right") - 1
        bits, rest = self.high[word], at - self.before[word]
        place = word * 64 - at
        for half in (32, 16, 8, 4, 2, 1):  # the half of the word that has the bit, then the half of that
            count = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            upper = rest >= count
            rest = rest - count * upper
            place += half * upper
            bits = bits >> (upper * np.uint64(half))
        return place << self.low_bits | (self.low[at].astype(np.int64) if self.low_bits else 0)


class Quantised:
    """Logarithms of probabilities as one byte each, in steps of 1/16 down to 10**-15.9."""

    def __init__(self, logs: np.ndarray):
        self.codes = np.clip(np.rint(logs * -16), 0, 255).astype(np.uint8)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.codes[at] / -16


def _search(values: np.ndarray, a: np.ndarray, b: np.ndarray, wanted: np.ndarray, hashes: bool = False) -> np.ndarray:
    """Where ``wanted`` is among the rising ``values`` from ``a`` to ``b`` (exclusive), or -1.

    32-bit ``hashes`` lie evenly, so in long lists the search begins around their share of the list.
    """
    if not len(values):
        return np.full(len(wanted), -1)
    low, high = a.copy(), b.copy()
    long = np.flatnonzero(b - a > 256) if hashes else ()
    if len(long):
        n, sought = (b - a)[long], wanted[long]
        share, reach = a[long] + (n * (sought / 2.0**32)).astype(np.int64), (1.5 * np.sqrt(n)).astype(np.int64)
        first, last = np.maximum(share - reach, a[long]), np.minimum(share + reach, b[long] - 1)
        above = values[first] <= sought
        low[long[above]] = first[above]
        below = values[last] > sought
        high[long[below]] = last[below]
    active = np.flatnonzero(high - low > 1)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        above = values[middle] > wanted[active]
        high[active[above]] = middle[above]
        low[active[~above]] = middle[~above]
        active = active[high[active] - low[active] > 1]
    at = np.minimum(low, len(values) - 1)
    return np.where((a < b) & (values[at] == wanted), at, -1)


def _smoothed(group: np.ndarray, groups: int, n: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of successors in their groups, and the share that each group passes on to shorter contexts."""
    lost = DISCOUNTS[np.minimum(n, 3)]
    total = np.maximum(np.bincount(group, n, groups), 1)
    passed = np.bincount(group, lost, groups) / total
    return (n - lost) / total[group] + passed[group] * lower, np.where(passed > 0, passed, 1.0)


def _with_whole_counts(keys: np.ndarray, n: np.ndarray, whole: np.ndarray, whole_n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising ``keys`` and their counts, where a context (the upper half of a key) that ``whole`` has is taken from there."""
    if not len(whole):
        return keys, n
    known = np.zeros(int(max(keys[-1:].max(initial=0), whole.max()) >> np.uint64(32)) + 1, bool)
    known[(whole >> np.uint64(32)).astype(np.int64)] = True
    own = ~known[(keys >> np.uint64(32)).astype(np.int64)]
    keys, n = np.concatenate([keys[own], whole]), np.concatenate([n[own], whole_n.astype(np.int64)])
    order = np.argsort(keys, kind="stable")  # quick for few rising runs
    return keys[order], n[order]


class Trie:
    """Successors of words ``0 .. words - 1``, from the trigrams ``(before, word, after)`` of training texts.

    ``before`` and ``after`` are 32-bit hashes; ``frequency`` gives the probability of such words without context.
    ``after_words (word, after, n)`` and ``after_pairs (before, word, after, n)`` are whole counts of what follows
    some words and pairs, of which the trigrams are only a part.
    """

    def __init__(self, words: int, before: np.ndarray, word: np.ndarray, after: np.ndarray, frequency,
                 after_words: tuple[np.ndarray, ...] = (_NONE,) * 3, after_pairs: tuple[np.ndarray, ...] = (_NONE,) * 4):
        high = lambda x: x.astype(np.uint64) << np.uint64(32)
        word = high(word)
        pairs, n = _with_whole_counts(*np.unique(word | after, return_counts=True), high(after_words[0]) | after_words[1], after_words[2])
        whole = high(after_pairs[1])
        contexts = np.unique(np.concatenate([word | before, whole | after_pairs[0]]))
        self.after, of = (pairs & _LOW).astype(np.uint32), (pairs >> np.uint64(32)).astype(np.int64)
        self.before, owner = (contexts & _LOW).astype(np.uint32), (contexts >> np.uint64(32)).astype(np.int64)
        begins = np.searchsorted(of, np.arange(words + 1))
        self.successors, self.contexts = EliasFano(begins), EliasFano(np.searchsorted(owner, np.arange(words + 1)))
        chance, passed = _smoothed(of, words, n, frequency(self.after))
        self.chance, self.passed = Quantised(np.log10(chance)), Quantised(np.log10(passed))
        context, pair = np.searchsorted(contexts, word | before), np.searchsorted(pairs, word | after)
        triples, n = np.unique(high(context) | pair.astype(np.uint64), return_counts=True)
        context, pair = np.searchsorted(contexts, whole | after_pairs[0]), np.searchsorted(pairs, whole | after_pairs[2])
        triples, n = _with_whole_counts(triples, n, high(context) | pair.astype(np.uint64), after_pairs[3])
        context, pair = (triples >> np.uint64(32)).astype(np.int64), (triples & _LOW).astype(np.int64)
        self.place = (pair - begins[of[pair]]).astype(np.uint32)
        self.pair_successors = EliasFano(np.searchsorted(context, np.arange(len(contexts) + 1)))
        chance, passed = _smoothed(context, len(contexts), n, chance[pair])
        self.pair_chance, self.pair_passed = Quantised(np.log10(chance)), Quantised(np.log10(passed))
        self.frequency = frequency

    def score(self, before: np.ndarray, word: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Log10 of the probability of ``after`` behind ``before`` and ``word``."""
        named, of = np.unique(word, return_inverse=True)  # pointers are read once for each word
        begins = self.successors[named][of]
        pair = _search(self.after, begins, self.successors[named + 1][of], after, hashes=True)
        out = np.empty(len(word))
        seen = pair >= 0
        out[seen] = self.chance[pair[seen]]
        out[~seen] = self.passed[word[~seen]] + np.log10(self.frequency(after[~seen]))
        context = _search(self.before, self.contexts[named][of], self.contexts[named + 1][of], before, hashes=True)
        known = np.flatnonzero(context >= 0)
        context = context[known]
        place = np.where(seen[known], pair[known] - begins[known], -1)
        triple = _search(self.place, self.pair_successors[context], self.pair_successors[context + 1], place)
        found = triple >= 0
        out[known[found]] = self.pair_chance[triple[found]]
        out[known[~found]] += self.pair_passed[context[~found]]
        return out


class _Frequencies:
    """Counts of the most frequent words, by hash, and the probability of any word without context."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, tokens: int, types: int):
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order]
        self.tokens, self.all = tokens, tokens + types + 1
        rarer = types - len(hashes) + 1  # with one for all that training never saw
        self.rare = (tokens - int(counts.sum()) + rarer) / rarer / self.all
        order = np.argsort(_short(self.hashes))
        self.short, self.chance = _short(self.hashes)[order], (self.counts[order] + 1) / self.all
        hot = self.counts > CLASS_TOKENS
        self.hot, self.classes = self.hashes[hot], -(-self.counts[hot] // CLASS_TOKENS)
        self.hot_pairs = _NONE  # rising; the word's place in ``hot``, then the short hash of the word before it

    def __call__(self, short: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.short, short), len(self.short) - 1)
        return np.where(self.short[at] == short, self.chance[at], self.rare) if len(self.short) else np.full(len(short), self.rare)

    def count(self, hashes: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return otherwise
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.counts[at], otherwise)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are very frequent, and the places of these in ``hot``."""
        if not len(self.hot):
            return np.empty(0, np.int64), _NONE
        at = np.minimum(np.searchsorted(self.hot, hashes), len(self.hot) - 1)
        found = np.flatnonzero(self.hot[at] == hashes)
        return found, at[found].astype(np.uint64)

    def class_of(self, hashes: np.ndarray, before: np.ndarray, text: np.ndarray) -> np.ndarray:
        """0, or for very frequent words a class by the word before, or by the text if the pair is as frequent."""
        out = np.zeros(len(hashes), np.uint32)
        split, at = self.places(hashes)
        frequent = np.isin(at << np.uint64(32) | _short(before[split]), self.hot_pairs)
        out[split] = mix(np.where(frequent, text[split], before[split])) % self.classes[at.astype(np.int64)].astype(np.uint64)
        return out

    def blocks_of(self, at: int, blocks: int) -> np.ndarray:
        """The blocks that hold classes of the very frequent word at a place in ``hot``."""
        return np.unique(_block(_class_keys(self.hot[at], np.arange(self.classes[at])), blocks))


def _class_keys(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return mix(hashes + (classes.astype(np.uint64) << np.uint64(32)))


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Blocks are ranges of keys."""
    return ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _short(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each hash; 0 only for 0, which stands for no word."""
    return np.where(hashes == 0, 0, np.maximum(hashes & _LOW, np.uint64(1))).astype(np.uint32)


def _neighbours(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words before and after each word of texts laid end to end, or 0."""
    before, after = np.roll(hashes, 1), np.roll(hashes, -1)
    before[np.cumsum(lengths) - lengths] = 0
    after[np.cumsum(lengths) - 1] = 0
    return before, after


def _counted(texts: DataFrame, keys, label: str) -> DataFrame:
    """``(key, n)``, staged: how often each of ``keys(words, lengths)`` comes in the column ``text``."""

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for _, data, offsets in byte_slices(batch.column(0)):
                hashes, _, firsts = words(data, offsets)
                held.append(np.unique(keys(np.insert(hashes, firsts[1:], _END), np.diff(firsts) + 1), return_counts=True))
                size += len(held[-1][0])
                if size > 2_000_000:
                    yield combined(held)
                    held, size = [], 0
        if held:
            yield combined(held)

    def combined(held):
        keys, of = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(np.bincount(of, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64))], ["key", "n"])

    counts = texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return stage_table(counts, fresh_dir(texts.sparkSession, label))


def _frequencies(texts: DataFrame) -> _Frequencies:
    """From the column ``text`` of training texts. Only the most frequent words come to the driver."""
    counts = _counted(texts, lambda hashes, _: hashes, "word-counts")
    size = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("types"), F.sum("n").alias("tokens")).orderBy(F.desc("size")).collect()  # under 1,000 rows
    known, least = 0, 1000
    for r in sizes:
        known += r.types
        if known > KNOWN_WORDS:
            break
        least = r.size
    top = counts.where(size >= least).toArrow()
    return _Frequencies(top["key"].to_numpy().view(np.uint64), top["n"].to_numpy(), sum(r.tokens for r in sizes), sum(r.types for r in sizes))


def _count_successors(texts: DataFrame, frequencies: _Frequencies) -> list[DataFrame]:
    """``(key, n)`` of all that follows very frequent words, and very frequent pairs, which ``frequencies`` then knows.

    A key is the place of the word or pair and the short hash of what follows.
    """
    if not len(frequencies.hot):
        return []
    beginning = np.uint64(len(frequencies.hot))  # stands for the place before a text's first word

    def behind_words(hashes, lengths):
        found, at = frequencies.places(hashes)
        after = _short(_neighbours(hashes, lengths)[1][found])
        return np.concatenate([(at << np.uint64(32) | after)[after > 0], beginning << np.uint64(32) | _short(hashes[np.cumsum(lengths) - lengths])])

    def behind_pairs(hashes, lengths):
        found, at = frequencies.places(hashes)
        before, after = (_short(x[found]) for x in _neighbours(hashes, lengths))
        pair = at << np.uint64(32) | before
        known = np.isin(pair, frequencies.hot_pairs) & (after > 0)
        return np.searchsorted(frequencies.hot_pairs, pair[known]).astype(np.uint64) << np.uint64(32) | after[known]

    after_words = _counted(texts, behind_words, "after-words")
    top = after_words.where(F.col("n") > CLASS_TOKENS).toArrow()["key"].to_numpy().view(np.uint64)  # one for each CLASS_TOKENS words at most
    before = np.append(_short(frequencies.hot), np.uint32(0))[(top >> np.uint64(32)).astype(np.int64)]
    short = _short(frequencies.hot)
    pairs = [np.flatnonzero(short == word).astype(np.uint64) << np.uint64(32) | b for word, b in zip((top & _LOW).astype(np.uint32), before, strict=True)]
    frequencies.hot_pairs = np.unique(np.concatenate([_NONE, *pairs]))
    after_words = after_words.where(F.shiftrightunsigned("key", 32) < int(beginning))
    return [after_words, _counted(texts, behind_pairs, "after-pairs")] if len(frequencies.hot_pairs) else [after_words]


def _count_messages(batches, blocks: int, frequencies: _Frequencies, of_pairs: bool):
    """Counts of successors for every block with a class of their word: a message for each word or pair."""
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.binary()) for name, kind in map(str.split, _MESSAGE.split(", "))])

    def sent(held):
        keys, n = (np.concatenate([x.column(k).to_numpy() for x in held]) for k in (0, 1))
        order = np.argsort(keys)
        keys, n = keys[order].view(np.uint64), n[order]
        begins = np.flatnonzero(np.diff(keys >> np.uint64(32), prepend=~np.uint64(0)))
        rows, size = [], 0
        for a, b in zip(begins, np.append(begins[1:], len(keys)), strict=True):
            at = keys[a] >> np.uint64(32)
            row = {"piece": _COUNTS, "after": (keys[a:b] & _LOW).astype(np.uint32).tobytes(), "runs": n[a:b].tobytes()}
            if of_pairs:
                pair = frequencies.hot_pairs[int(at)]
                at, row["before"] = pair >> np.uint64(32), (pair & _LOW).astype(np.uint32).tobytes()
            row["words"] = frequencies.hot[int(at)].tobytes()
            for block in frequencies.blocks_of(int(at), blocks):
                rows.append({"block": int(block), **row})
                size += 12 * int(b - a)
                if size > COUNT_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size > 1_000_000:
            yield from sent(held)
            held, size = [], 0
    if size:
        yield from sent(held)


def _messages(held: list, piece: int, blocks: int, frequencies: _Frequencies) -> pa.RecordBatch:
    """The words of a piece's texts for the blocks they belong to. The first message also says what the texts are."""
    about = io.BytesIO()
    rows = pa.Table.from_batches([b for b, *_ in held])
    with pa.ipc.new_stream(about, rows.schema) as out:
        out.write_table(rows)
    hashes = np.concatenate([h for _, h, _ in held])
    lengths = np.concatenate([n for *_, n in held])
    text = np.repeat(np.arange(len(lengths)), lengths)
    before, after = _neighbours(hashes, lengths)
    keys = _class_keys(hashes, frequencies.class_of(hashes, before, rows["row"].to_numpy().view(np.uint64)[text]))
    order = np.argsort(keys)
    keys, text = keys[order], text[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    runs = np.diff(np.append(begins, len(keys))).astype(np.uint32)
    block = _block(keys[begins], blocks)
    first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    cuts, token_cuts = np.append(first, len(begins)), np.append(begins[first], len(keys))
    marked = (text | np.where(rows["training"].to_numpy(zero_copy_only=False)[text], _TAUGHT, 0)).astype(np.uint16)

    def cut(values: np.ndarray, at: np.ndarray) -> pa.Array:
        return pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())

    of_word, of_token = (hashes[order][begins], runs), (_short(before[order]), _short(after[order]), marked)
    return pa.record_batch(
        [pa.array(block[first]), pa.array(np.full(len(first), piece)), *(cut(x, cuts) for x in of_word), *(cut(x, token_cuts) for x in of_token),
         pa.array([about.getvalue()] + [None] * (len(first) - 1), pa.binary())], [c.split()[0] for c in _MESSAGE.split(", ")])


def _whole_counts(table: pa.Table, hashes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """What follows very frequent words and pairs, for the words of a block, from the messages that hold counts."""
    found = [[(_NONE,) * 3], [(_NONE,) * 4]]
    for row in table.select(["words", "before", "after", "runs"]).to_pylist():
        named = np.frombuffer(row["words"], np.uint64)
        at = np.searchsorted(hashes, named)
        if at[0] == len(hashes) or hashes[at[0]] != named[0]:
            continue
        after, n = np.frombuffer(row["after"], np.uint32), np.frombuffer(row["runs"], np.int64)
        before = [] if row["before"] is None else [np.repeat(np.frombuffer(row["before"], np.uint32), len(n))]
        found[len(before)].append((*before, np.repeat(at, len(n)), after, n))
    return [tuple(np.concatenate(c).astype(np.uint64) for c in zip(*rows, strict=True)) for rows in found]


def _score_block(table: pa.Table, frequencies: _Frequencies) -> pa.Table:
    """What the words of one block add to the scores of the texts they stand in."""
    counts = pc.equal(table["piece"], _COUNTS)
    counted, table = table.filter(counts), table.filter(pc.invert(counts))
    read = lambda c, kind: np.frombuffer(b"".join(table[c].to_pylist()), kind)
    before, after, marked = read("before", np.uint32), read("after", np.uint32), read("texts", np.uint16)
    hashes, word = np.unique(read("words", np.uint64), return_inverse=True)
    word, taught = np.repeat(word, read("runs", np.uint32)), marked >= _TAUGHT
    learn = taught & (after > 0)
    trie = Trie(len(hashes), before[learn], word[learn], after[learn], frequencies, *_whole_counts(counted, hashes))
    count = frequencies.count(hashes, np.bincount(word[taught], minlength=len(hashes)))
    base = np.log10(count + 1.0)
    score = np.where(before == 0, base[word] - np.log10(frequencies.all), 0.0)  # nothing comes before a text's first word
    for a in range(0, len(word), SCORED_WORDS):
        inner = a + np.flatnonzero(after[a : a + SCORED_WORDS])
        score[inner] += trie.score(before[inner], word[inner], after[inner])
    values = (base[word], (count > 0)[word], score)
    text = (marked & (_TAUGHT - 1)).astype(np.int64)
    cuts = np.cumsum([0, *(len(x) // 2 for x in table["texts"].to_pylist())])
    out = [[], [], [], []]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        low = text[a:b].min()
        own = text[a:b] - low
        found = np.flatnonzero(np.bincount(own))
        sums = [found + low, *(np.bincount(own, x[a:b])[found] for x in values)]
        for column, x, kind in zip(out, sums, (np.uint16, np.float32, np.uint32, np.float32), strict=True):
            column.append(x.astype(kind).tobytes())
    return pa.table([table["piece"], *(pa.array(c, pa.binary()) for c in out), table["about"]], [c.split()[0] for c in _SUMS.split(", ")])


def _total(table: pa.Table, frequencies: _Frequencies) -> pa.Table:
    """The scores of a piece's texts."""
    rows = pa.ipc.open_stream(next(x for x in table["about"].to_pylist() if x is not None)).read_all()
    text = np.frombuffer(b"".join(table["texts"].to_pylist()), np.uint16)
    base, known, score = (
        np.bincount(text, np.frombuffer(b"".join(table[c].to_pylist()), kind), len(rows)) for c, kind in (("base", np.float32), ("known", np.uint32), ("score", np.float32)))
    n = rows["n_tokens"].to_numpy()
    added = [n, known.astype(np.int64), np.full(len(rows), frequencies.tokens), base - n * np.log10(frequencies.all), score]
    return pa.table([rows["doc_id"], rows["training"], *map(pa.array, added)], ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, training, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs (doc_id, text, training)``.

    ``score`` is the log10 of the text's probability under the model of the texts
    whose ``training`` is true. Tokens are a text's words, A-Z in lower case, and
    one end. ``base_score`` adds up ``log10((c + 1) / (N + V + 1))``: a token's
    count, all tokens and distinct tokens of training; ``n_known`` counts tokens
    with ``c > 0`` and ``train_tokens`` is ``N``.

    Null texts count as empty and a null ``training`` as false. Repeated rows and
    null ids stay. Without training texts all scores are 0. ``docs`` is read
    up to four times and should come from files, so that a lost task finds its rows again.
    """
    spark = docs.sparkSession
    taught = F.coalesce("training", F.lit(False))
    training = docs.where(taught).select("text")
    frequencies = _frequencies(training)
    successors = _count_successors(training, frequencies)
    blocks = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-frequencies.tokens // BLOCK_TOKENS))
    shared = spark.sparkContext.broadcast(frequencies)  # at most KNOWN_WORDS words

    def send(batches):
        piece = TaskContext.get().partitionId() << 32
        held, tokens, texts = [], 0, 0
        for batch in (b.slice(k, PIECE_TEXTS) for b in batches for k in range(0, len(b), PIECE_TEXTS)):
            for at, data, offsets in byte_slices(batch.column(3)):
                hashes, _, firsts = words(data, offsets)
                lengths = np.diff(firsts) + 1
                size = len(lengths)
                if held and (tokens + len(hashes) > PIECE_TOKENS or texts + size > PIECE_TEXTS):
                    yield _messages(held, piece, blocks, shared.value)
                    held, tokens, texts, piece = [], 0, 0, piece + 1
                rows = pa.record_batch([*(batch.column(k).slice(at, size) for k in range(3)), pa.array(lengths)], ["doc_id", "training", "row", "n_tokens"])
                held.append((rows, np.insert(hashes, firsts[1:], _END), lengths))
                tokens, texts = tokens + len(hashes) + size, texts + size
        if held:
            yield _messages(held, piece, blocks, shared.value)

    rows = docs.select("doc_id", taught.alias("training"), F.xxhash64("doc_id").alias("row"), "text")
    messages = rows.mapInArrow(send, _MESSAGE)
    for counts, of_pairs in zip(successors, (False, True)):
        messages = messages.unionByName(counts.mapInArrow(lambda batches, of_pairs=of_pairs: _count_messages(batches, blocks, shared.value, of_pairs), _MESSAGE))
    sums = messages.groupBy("block").applyInArrow(lambda table: _score_block(table, shared.value), _SUMS)
    schema = docs.select("doc_id").schema.add("training", "boolean")
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    return sums.groupBy("piece").applyInArrow(lambda table: _total(table, shared.value), schema)
