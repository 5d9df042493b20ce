"""Versioned Parquet tables with a commit log, for idempotent incremental
updates without a table format.

A table lives under ``root``: each version ``v`` is a full Parquet snapshot
in ``root/v=<v>`` and becomes visible only when ``root/_commits/<v>`` is
written, after the snapshot. Writing a version again (a retried batch)
overwrites its uncommitted snapshot; a committed version is never
rewritten, so re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.sources.tables import list_names, path_exists, write_marker

_VERSION_WIDTH = 12


def _vname(v: int) -> str:
    return str(v).zfill(_VERSION_WIDTH)


class VersionedTable:
    """One logical table with committed, numbered snapshots."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def committed(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.root}/_commits") if n.isdigit())

    def is_committed(self, v: int) -> bool:
        return path_exists(self.spark, f"{self.root}/_commits/{_vname(v)}")

    def latest_before(self, v: int) -> int | None:
        older = [c for c in self.committed() if c < v]
        return older[-1] if older else None

    def read(self, v: int | None = None) -> DataFrame:
        """Snapshot ``v`` (default: the latest committed); empty if none."""
        if v is None:
            c = self.committed()
            v = c[-1] if c else None
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={_vname(v)}")

    def read_all(self) -> DataFrame:
        """The rows of all committed snapshots together, for tables whose versions
        hold only what each one adds."""
        paths = [f"{self.root}/v={_vname(v)}" for v in self.committed()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, v: int) -> None:
        """Write snapshot ``v`` (uncommitted)."""
        df.write.mode("overwrite").parquet(f"{self.root}/v={_vname(v)}")

    def commit(self, v: int, note: str = "") -> None:
        write_marker(self.spark, f"{self.root}/_commits/{_vname(v)}", note)
