"""CSV deliveries and Parquet staging.

CSV files are written RFC-4180 style (``"`` quotes, doubled to escape) with
outer white space kept. A null is written as an empty unquoted field and an
empty string as ``""``; reading back uses a null token that never occurs in
data, so the two stay apart. Reading uses ``multiLine`` so quoted line
breaks survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Reader-side null token: unquoted empty fields map to it, and no written
# value equals it, so only true nulls read back as null.
_READ_NULL = "\u0000\u0001catalink-null\u0001\u0000"

# Without a fixed line separator the reader takes the first it meets, which may
# be a carriage return inside a value.
_COMMON = {"lineSep": "\n", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", mode: str = "overwrite") -> None:
    """Write ``df`` as CSV part files under ``path``.

    ``mode='overwrite'`` replaces earlier output; ``mode='errorifexists'``
    fails when ``path`` exists and leaves it untouched.
    """
    df.write.mode(mode).options(header=header, sep=sep, **_COMMON).csv(path)


def read_csv(spark: SparkSession, path: str, schema, header: bool = True, sep: str = ",") -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema (no
    inference, so ids such as ``007`` stay text)."""
    return (
        spark.read.schema(schema)
        .options(header=header, sep=sep, multiLine=True, nullValue=_READ_NULL, emptyValue="", mode="FAILFAST", **_COMMON)
        .csv(path)
    )


def stage_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return the table read back,
    so later steps start from the stored rows instead of the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
