"""Column-level cleaning of titles and writer credits.

Every function maps a ``Column`` to a ``Column`` built only from native Spark
expressions, so a whole cleaning profile compiles into one whole-stage-codegen
projection and never leaves the JVM. Null input stays null.

Two profiles exist because exact-title and edit-distance matching need
different amounts of normalisation:

* ``light`` keeps inner spacing and apostrophes; it feeds exact-title matching.
* ``full`` also removes tabs, line feeds and apostrophes, collapses spaces and
  erases "unknown writer" phrases inside longer credits; it feeds
  edit-distance title matching.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value credit placeholders that mean "no writer known".
CREDIT_PLACEHOLDERS = ("UNKNOWN", "UNKNOWN WRITER", "UNKNOWN WRITER (999990)")

# The phrase erased inside credits by the full profile, optionally followed by
# the placeholder writer number; it must not touch a letter, digit or
# underscore on either side.
UNKNOWN_WRITER_PHRASE = r"(?<![\p{L}\p{N}_])UNKNOWN WRITER(?![\p{L}\p{N}_])(?: \(999990\))?"

LIGHT_TITLE_DELETE = '"-|'
FULL_TITLE_DELETE = "\t\n\"'-|"
EDGE_WHITESPACE = " \t\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_case(c: Column | str) -> Column:
    """Upper-case by full Unicode case mapping (``ß`` becomes ``SS``)."""
    return F.upper(_col(c))


def delete_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def trim_chars(c: Column | str, chars: str = EDGE_WHITESPACE) -> Column:
    """Strip the given characters from both ends."""
    return F.btrim(_col(c), F.lit(chars))


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 only from both ends."""
    return F.btrim(_col(c), F.lit(" "))


def collapse_spaces(c: Column | str) -> Column:
    """Replace each run of U+0020 by a single space."""
    return F.regexp_replace(_col(c), " {2,}", " ")


def _null_unless(c: Column | str, keep) -> Column:
    """``c`` where ``keep(c)`` holds, else null. A value that took work to clean is
    computed once here; comparing and returning it by name would compute it twice."""
    return F.get(F.filter(F.array(_col(c)), keep), F.lit(0))


def blank_to_null(c: Column | str) -> Column:
    return _null_unless(c, lambda v: v != F.lit(""))


def null_placeholders(c: Column | str, values=CREDIT_PLACEHOLDERS) -> Column:
    """Null a value that is empty or exactly one of the placeholders."""
    return _null_unless(c, lambda v: ~v.isin("", *values))


def erase_unknown_writer(c: Column | str) -> Column:
    """Erase "UNKNOWN WRITER" (and a following " (999990)") inside a credit."""
    return F.regexp_replace(_col(c), UNKNOWN_WRITER_PHRASE, "")


def title_light(c: Column | str) -> Column:
    """Upper; delete quotes, hyphens, pipes; trim space/tab/LF; blank to null."""
    return blank_to_null(trim_chars(delete_chars(upper_case(c), LIGHT_TITLE_DELETE)))


def title_full(c: Column | str) -> Column:
    """Upper; delete tab, LF, quotes, apostrophes, hyphens, pipes; collapse
    spaces; trim spaces; blank to null."""
    cleaned = collapse_spaces(delete_chars(upper_case(c), FULL_TITLE_DELETE))
    return blank_to_null(trim_spaces(cleaned))


def credit_light(c: Column | str) -> Column:
    """Upper; delete ``?``; trim space/tab/LF; placeholder or blank to null."""
    return null_placeholders(trim_chars(delete_chars(upper_case(c), "?")))


def credit_full(c: Column | str) -> Column:
    """Upper; delete tab and LF; erase unknown-writer phrases; trim spaces;
    placeholder or blank to null."""
    erased = erase_unknown_writer(delete_chars(upper_case(c), "\t\n"))
    return null_placeholders(trim_spaces(erased))


PROFILES = {
    "light": (title_light, credit_light),
    "full": (title_full, credit_full),
}


def cleaners(profile: str):
    """Return ``(title_fn, credit_fn)`` for a profile name."""
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown cleaning profile {profile!r}; use one of {sorted(PROFILES)}") from None
