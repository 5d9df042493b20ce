"""Monthly incremental linkage: link each export batch as it lands and merge
its pairs into the standing match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.sources.tables import fresh_dir, read_catalog, read_table
from catalink.streaming.exact_merge import ExactLinkageTable


def link_month(table: ExactLinkageTable, assets: DataFrame, month: int) -> bool:
    """Merge one export month (``export_month == month``); a month already
    done is skipped. Returns whether anything was applied."""
    rows = assets.filter(F.col("export_month") == month)
    return table.apply(rows, month, note=f"export_month={month}")


def incremental_monthly_linkage(catalog: DataFrame, assets: DataFrame, root: str) -> DataFrame:
    """Process every export month in ascending order into the table at
    ``root`` and return the final match table.

    The month list is one small aggregate (one value per month).
    """
    table = ExactLinkageTable(catalog.sparkSession, root, catalog)
    months = [r[0] for r in assets.select("export_month").distinct().orderBy("export_month").collect()]
    for m in months:
        link_month(table, assets, m)
    return table.read()


def run_incremental_monthly_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    assets = read_table(spark, base_dir, "asset_export", ["asset_id", "title", "writers", "export_month"])
    root = fresh_dir(spark, "monthly-linkage")
    catalog = read_catalog(spark, base_dir)
    out = incremental_monthly_linkage(catalog, assets, root)
    # Running the months again must change nothing: every month is committed.
    incremental_monthly_linkage(catalog, assets, root)
    return out
