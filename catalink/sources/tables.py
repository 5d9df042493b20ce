"""Input tables and the shared working folder.

Tables are Parquet files ``<base_dir>/<name>.parquet``. Readers select only
the columns a job needs, so Spark prunes the scan.

Jobs that stage intermediates or write deliveries without a caller-given
path work under the folder named by ``spark.checkpoint.dir`` (the cluster's
shared folder).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CATALOG_COLUMNS = ("song_id", "title", "composer")
ASSET_COLUMNS = ("row_index", "asset_id", "title", "writers")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_catalog(spark: SparkSession, base_dir: str, columns=CATALOG_COLUMNS) -> DataFrame:
    return read_table(spark, base_dir, "song_catalog", columns)


def read_assets(spark: SparkSession, base_dir: str, columns=ASSET_COLUMNS) -> DataFrame:
    return read_table(spark, base_dir, "asset_export", columns)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``).

    A session without the setting is an error: machine-local folders are not
    visible to other executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    d = f"{shared_dir(spark)}/checkpoints"
    sc.setCheckpointDir(d)
    return d


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small file, e.g. a completion marker."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
