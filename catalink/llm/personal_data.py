"""Find personal data by labelers that vote, with no hand-labelled example.

Strict patterns give the base spans: e-mail addresses, IP addresses, payment
cards and telephone numbers. Looser patterns propose more: spelled-out addresses,
telephone numbers without a country code, national id numbers and secret keys.
Labelers look at each candidate: its shape, a gazetteer of words that announce
such data, the characters at its edges, and the plausibility of its value. Each
votes for, against or not at all. Expectation-maximisation estimates from the
votes alone how reliable each labeler is, and a logistic classifier learns from
the result which proposals to accept. Base spans always stay.

All work on texts is done by SQL functions. Only the counts of vote patterns, at
most a few hundred rows whatever the corpus, are read by the driver.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir

KINDS = ["email", "ip", "card", "phone", "id", "secret"]

# Possessive repeats and the look behind each pattern keep Java's matching linear
# and off the stack; they find what plain greedy patterns find.
_ADDRESS = "[A-Za-z0-9._%+-]"
BASE = {
    "email": rf"(?:\G|(?<!{_ADDRESS})){_ADDRESS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<!{_ADDRESS}){_ADDRESS}{{1,64}}\x20?(?:\[at\]|\(at\)|\x20at\x20)\x20?[A-Za-z0-9-]{{1,63}}\x20?(?:\[dot\]|\(dot\)|\x20dot\x20)\x20?[A-Za-z]{{2,}}",
    "phone": r"(?<![0-9+-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "secret": r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{24,}",
}
#: Words that announce personal data, looked for shortly before a candidate.
GAZETTEER = {
    "email": "mail|contact|write|address",
    "phone": "phone|tel|call|mobile|fax|dial",
    "id": "ssn|social|security|passport|insurance|identity",
    "secret": "token|key|secret|password|passwd|credential|bearer",
}
#: A proposal is accepted from this probability on.
ACCEPTED = 0.5

_VOTES = 4
#: Values of a long array that are handled together, so that no step looks at all of them.
_BLOCK = 64


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _valid(kind: str, value: str) -> str:
    """SQL: does a match of the base pattern pass the kind's check?"""
    digits = _digits(value)
    if kind == "ip":
        return f"forall(split({value}, '[.]'), x -> length(trim(LEADING '0' FROM x)) <= 3 AND coalesce(try_cast(x AS decimal(38, 0)), 0) <= 255)"
    if kind == "card":
        double = "transform(split(reverse(d), ''), (c, i) -> int(c) * (1 + i % 2) - if(i % 2 = 1 AND int(c) > 4, 9, 0))"
        luhn = f"aggregate({double.replace('reverse(d)', f'reverse({digits})')}, 0, (a, x) -> a + x) % 10 = 0"
        return f"CASE WHEN length({digits}) BETWEEN 14 AND 19 THEN {luhn} ELSE false END"
    if kind == "phone":
        return f"length({digits}) BETWEEN 10 AND 15"
    return "true"


def _located(docs: DataFrame, name: str, pattern: str, needed: str) -> DataFrame:
    """``docs`` with the matches of a pattern as ``array<struct<start, stop, value, before, after>>``.

    What lies between the matches tells where they are, in code points. Texts
    that fail the condition ``needed`` are not searched.
    """
    p = pattern.replace("\\", "\\\\")
    none = "cast(array() AS array<string>)"
    docs = docs.withColumn("_found", F.expr(f"if(text {needed}, regexp_extract_all(text, '{p}', 0), {none})"))
    docs = docs.withColumn("_between", F.expr(f"if(size(_found) = 0, {none}, split(text, '{p}', -1))"))
    steps = "transform(_found, (m, i) -> length(_between[i]) + length(m))"
    docs = docs.withColumn("_ends", _prefix_sums(steps))
    spot = "struct(v.ends[i] - length(m) AS start, v.ends[i] AS stop, m AS value, right(v.between[i], 32) AS before, left(v.between[i + 1], 1) AS after)"
    spots = _bound("_found AS found, _between AS between, _ends AS ends", f"transform(v.found, (m, i) -> {spot})")
    return docs.withColumn(name, F.expr(spots)).drop("_found", "_between", "_ends")


def _bound(values: str, body: str) -> str:
    """SQL: ``body`` with ``v`` for a struct of ``values``, which are computed once and not at each step of the body."""
    return f"transform(array(struct({values})), v -> {body})[0]"


def _prefix_sums(numbers: str) -> Column:
    """Sums up to each number of an array, in SQL. A growing array is copied at each step,
    so sums run within blocks first and then over the blocks."""
    run = "aggregate({}, cast(array() AS array<int>), (a, x) -> concat(a, array(x + coalesce(get(a, size(a) - 1), 0))))"
    blocks = _blocks(numbers)
    sums = f"transform({blocks}, b -> {run.format('b')})"
    before = run.format(f"transform({blocks}, b -> aggregate(b, 0, (a, x) -> a + x))")
    return F.expr(f"flatten(zip_with({sums}, slice(concat(array(0), {before}), 1, size({blocks})), (b, more) -> transform(b, x -> x + more)))")


def _blocks(array: str) -> str:
    """SQL: the array cut into arrays of ``_BLOCK`` values."""
    return _bound(f"{array} AS all", f"transform(sequence(0, (size(v.all) - 1) div {_BLOCK}), k -> slice(v.all, k * {_BLOCK} + 1, {_BLOCK}))")


def _candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_base``, the base spans, and ``_more``, the proposals with their votes."""
    needed = {"email": "LIKE '%@%'"}
    for kind, pattern in BASE.items():
        docs = _located(docs, f"_{kind}", pattern, needed.get(kind, "RLIKE '[0-9]'"))
    span = "transform(filter(_{k}, x -> {ok}), x -> named_struct('start', x.start, 'rank', {r}, 'stop', x.stop))"
    base = ", ".join(span.format(k=k, ok=_valid(k, "x.value"), r=KINDS.index(k)) for k in BASE)
    docs = docs.withColumn("_base", F.expr(f"array_sort(concat({base}))")).drop(*(f"_{k}" for k in BASE))
    loose_needed = {"email": "RLIKE '(?i)[(\\\\[ ]dot[)\\\\] ]'", "secret": "RLIKE '[A-Za-z0-9_]{24}'"}
    for kind, pattern in LOOSE.items():
        docs = _located(docs, f"_{kind}", pattern, loose_needed.get(kind, "RLIKE '[0-9]{3}[ .)-]'"))
    more = []
    for kind in LOOSE:
        value = "x.value RLIKE '[0-9]' AND x.value RLIKE '[A-Za-z]'" if kind == "secret" else "x.value RLIKE '[1-9]'" if kind in ("phone", "id") else "true"
        votes = [
            "0" if kind in ("email", "secret") else "1",
            f"if(lower(x.before) RLIKE '{GAZETTEER[kind]}', 1, 0)",
            "if(x.before RLIKE '[\\\\w]$' OR x.after RLIKE '^\\\\w', -1, 1)",
            f"if({value}, {'1' if kind != 'phone' else '0'}, -1)",
        ]
        code = " + ".join(f"({v} + 1) * {3**i}" for i, v in enumerate(votes))
        more.append(f"transform(_{kind}, x -> named_struct('start', x.start, 'rank', {KINDS.index(kind)}, 'stop', x.stop, 'votes', {code}))")
    docs = docs.withColumn("_spans", F.expr(f"transform({_blocks('_base')}, b -> struct(array_min(b).start AS start, array_max(transform(b, x -> x.stop)) AS stop, b AS of))"))
    meets = "{0}.start < x.stop AND x.start < {0}.stop"
    apart = f"NOT exists(v.spans, b -> {meets.format('b')} AND exists(b.of, s -> {meets.format('s')}))"
    return docs.withColumn("_more", F.expr(_bound(f"concat({', '.join(more)}) AS more, _spans AS spans", f"filter(v.more, x -> {apart})"))).drop("_spans", *(f"_{k}" for k in LOOSE))


def _decode(code: int) -> list[int]:
    return [code // 3**i % 3 - 1 for i in range(_VOTES)]


def learn_reliability(counts: dict[tuple[int, int], int], base: int, rounds: int = 50) -> dict[tuple[int, int], float]:
    """Probability that a proposal is personal data, for each ``(kind, votes)``.

    ``counts`` says how often each occurs; ``base`` spans count as proposals that
    every labeler favours. Labelers are taken to err independently.
    """
    rows = [(kind, _decode(code), n) for (kind, code), n in counts.items()]
    rows.append((-1, [1] * _VOTES, max(base, 1)))
    prior = 0.5
    good = [{-1: 0.1, 0: 0.3, 1: 0.6} for _ in range(_VOTES)]
    bad = [{-1: 0.4, 0: 0.4, 1: 0.2} for _ in range(_VOTES)]
    chance = [0.0] * len(rows)
    for _ in range(rounds):
        for i, (_, votes, _) in enumerate(rows):
            a = prior * math.prod(good[k][v] for k, v in enumerate(votes))
            b = (1 - prior) * math.prod(bad[k][v] for k, v in enumerate(votes))
            chance[i] = a / (a + b)
        total = sum(n for *_, n in rows)
        prior = (sum(c * n for c, (*_, n) in zip(chance, rows, strict=True)) + 1) / (total + 2)
        for k, v in product(range(_VOTES), (-1, 0, 1)):
            for table, sign in ((good, 1), (bad, 0)):
                weight = [(c if sign else 1 - c) * n for c, (*_, n) in zip(chance, rows, strict=True)]
                # the first beliefs count like ten examples, so that no labeler turns round on thin evidence
                start = {1: {-1: 0.1, 0: 0.3, 1: 0.6}, 0: {-1: 0.4, 0: 0.4, 1: 0.2}}[sign][v]
                table[k][v] = (sum(w for w, (_, votes, _) in zip(weight, rows, strict=True) if votes[k] == v) + 10 * start) / (sum(weight) + 10)
    # the span classifier: logistic regression on the votes, taught by the estimated chances
    weights = [0.0] * (_VOTES + 1)
    total = sum(n for *_, n in rows)
    for _ in range(2000):
        slope = [0.0] * len(weights)
        for (_, votes, n), c in zip(rows, chance, strict=True):
            x = [*votes, 1]
            p = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x, strict=True))))
            for k, v in enumerate(x):
                slope[k] += (c - p) * v * n / total
        weights = [w + s for w, s in zip(weights, slope, strict=True)]
    return {
        (kind, code): 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, [*_decode(code), 1], strict=True))))
        for kind, code in counts
    }


def _joined(spans: str) -> Column:
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', {names}[x.rank], x.start, x.stop)), ',')")


def find_personal_data(docs: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """``(doc_id, base, spans, base_counts, counts)`` for every row of ``docs (doc_id, text)``.

    ``base`` and ``spans`` are ``kind:start:stop`` by start and then kind, joined
    by commas; positions count code points, stop exclusive. ``spans`` holds the
    base spans and the accepted proposals. ``base_counts`` has the number of base
    spans of each of the four base kinds, ``counts`` that of all spans of each
    kind. Null texts count as empty; repeated rows and null ids stay.
    """
    found = _candidates(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).drop("text")
    found = stage_table(found, fresh_dir(docs.sparkSession, "personal-data"))  # spans are few, so texts are searched once
    votes = found.select(F.explode(F.expr("concat(transform(_more, x -> struct(x.rank AS rank, x.votes AS votes)), transform(_base, x -> struct(-1 AS rank, 0 AS votes)))")).alias("x"))
    counts = {(r[0], r[1]): r[2] for r in votes.groupBy("x.rank", "x.votes").count().collect()}  # at most 4 * 81 + 1 rows
    base = counts.pop((-1, 0), 0)
    chosen = [kind * 100 + code for (kind, code), p in learn_reliability(counts, base).items() if p >= accepted]
    taken = f"filter(_more, x -> x.rank * 100 + x.votes IN ({', '.join(map(str, chosen)) or '-1'}))"
    every = f"array_sort(concat(_base, transform({taken}, x -> struct(x.start AS start, x.rank AS rank, x.stop AS stop))))"

    def per_kind(spans: str, kinds) -> Column:
        return F.expr("named_struct(" + ", ".join(f"'{k}', cast(size(filter({spans}, x -> x.rank = {KINDS.index(k)})) AS bigint)" for k in kinds) + ")")

    return found.withColumn("_all", F.expr(every)).select(
        "doc_id", _joined("_base").alias("base"), _joined("_all").alias("spans"), per_kind("_base", BASE).alias("base_counts"), per_kind("_all", KINDS).alias("counts"))
