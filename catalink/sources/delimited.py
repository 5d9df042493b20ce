"""Quote-aware parsing of delimited text delivered as lines.

Rules: a field that opens with a double quote runs to the next lone quote
and may hold delimiters and line breaks; a doubled quote inside it stands for
one quote; those quotes are removed and all other quotes are kept. An
unquoted empty field is null, a quoted empty field the empty string. A record
is bad when text follows a closing quote before the next delimiter or the
record end, or when it ends inside an open quote.

Two small per-row helpers do the character scanning; everything around them
(assembling records from lines, numbering, joining headers) is Spark:

* :func:`line_transition` tells, for one line, whether it ends inside an open
  quote when it starts outside one and when it starts inside one. Composing
  these per-line functions in line order gives each line's start state with
  an ordered prefix scan, without reading a file in one task.
* :func:`parse_record` splits one assembled record into fields.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs so executors need not install the
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTE = '"'


def _ends_inside(line: str, delim: str, inside: bool) -> bool:
    i, n = 0, len(line)
    at_start = not inside
    quoted = inside
    while i < n:
        ch = line[i]
        if quoted:
            if ch == QUOTE:
                if i + 1 < n and line[i + 1] == QUOTE:
                    i += 2
                    continue
                quoted = False
            i += 1
            continue
        if at_start:
            at_start = False
            if ch == QUOTE:
                quoted = True
                i += 1
                continue
        if ch == delim:
            at_start = True
        i += 1
    return quoted


def line_transition(line: str, delim: str) -> tuple[int, int]:
    """``(end state when starting outside, end state when starting inside)``
    with 1 meaning "inside an open quoted field"."""
    return int(_ends_inside(line, delim, False)), int(_ends_inside(line, delim, True))


def parse_record(text: str, delim: str) -> tuple[list[str | None], bool, bool]:
    """``(fields, text_after_quote, unterminated)`` for one record."""
    fields: list[str | None] = []
    after_quote = False
    unterminated = False
    i, n = 0, len(text)
    while True:
        if i < n and text[i] == QUOTE:
            i += 1
            buf = []
            closed = False
            while i < n:
                ch = text[i]
                if ch == QUOTE:
                    if i + 1 < n and text[i + 1] == QUOTE:
                        buf.append(QUOTE)
                        i += 2
                        continue
                    closed = True
                    i += 1
                    break
                buf.append(ch)
                i += 1
            fields.append("".join(buf))
            if not closed:
                unterminated = True
                break
            j = i
            while i < n and text[i] != delim:
                i += 1
            if i > j:
                after_quote = True
        else:
            j = i
            while i < n and text[i] != delim:
                i += 1
            fields.append(text[j:i] if i > j else None)
        if i >= n:
            break
        i += 1
    return fields, after_quote, unterminated


_TRANSITION = T.StructType([T.StructField("f0", T.IntegerType()), T.StructField("f1", T.IntegerType())])
_PARSED = T.StructType([
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("after_quote", T.BooleanType()),
    T.StructField("unterminated", T.BooleanType()),
])


def _transitions(lines: pd.Series, delims: pd.Series) -> pd.DataFrame:
    out = [line_transition(a, d) for a, d in zip(lines.tolist(), delims.tolist())]
    return pd.DataFrame(out, columns=["f0", "f1"])


def _records(texts: pd.Series, delims: pd.Series) -> pd.DataFrame:
    out = [parse_record(a, d) for a, d in zip(texts.tolist(), delims.tolist())]
    return pd.DataFrame(out, columns=["fields", "after_quote", "unterminated"])


line_transition_udf = F.pandas_udf(_transitions, _TRANSITION)
parse_record_udf = F.pandas_udf(_records, _PARSED)
