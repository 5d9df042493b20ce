"""Longest-common-subsequence length, the one step of token-set scoring that
Spark has no native expression for.

``lcs_length`` is the bit-parallel algorithm of Allison and Dix as refined by
Hyyrö ("Bit-parallel LCS-length computation revisited", 2004): one pass over
the second string, four integer operations per character, with Python's
arbitrary-precision integers as the bit vector. ``lcs_length_udf`` applies it
to Arrow batches and memoises repeated pairs inside a batch, because the
same credit pair recurs across many candidate rows.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need not install the
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    bit = 1
    for ch in a:
        masks[ch] = masks.get(ch, 0) | bit
        bit <<= 1
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        m = masks.get(ch)
        if m is None:
            continue
        u = v & m
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def _lcs_series(a: pd.Series, b: pd.Series) -> pd.Series:
    memo: dict[tuple[str, str], int] = {}
    out = []
    for x, y in zip(a.tolist(), b.tolist()):
        if not x or not y:
            out.append(0)
            continue
        key = (x, y)
        v = memo.get(key)
        if v is None:
            v = lcs_length(x, y)
            memo[key] = v
        out.append(v)
    return pd.Series(out, dtype="int32")


lcs_length_udf = F.pandas_udf(_lcs_series, T.IntegerType())
