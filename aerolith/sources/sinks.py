"""Writers. Every write replaces earlier output at the target path."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aerolith.session import file_system


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  cluster_by: list[str] | None = None) -> str | None:
    """Write ZSTD Parquet, replacing earlier output only once the new one is complete.

    The table is written to a fresh folder beside ``path`` and then takes its
    place, so a failed job leaves the earlier table as it was. That table is moved
    aside, not deleted: its new path is returned (None if there was none).

    ``cluster_by`` gives each file its own range of these columns, so that readers
    skip the files that a filter cannot match.
    """
    fs, target = file_system(df.sparkSession, path.rstrip("/"))
    run = uuid.uuid4().hex[:12]
    # Names with a leading underscore are invisible to readers of the parent folder.
    fresh, aside = (target.getParent().suffix(f"/_{target.getName()}.{kind}-{run}")
                    for kind in ("new", "replaced"))
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(fresh.toString())
    except Exception:
        fs.delete(fresh, True)
        raise
    replaced = fs.exists(target)
    if replaced and not fs.rename(target, aside):
        raise OSError(f"cannot move {path} aside; the new table is in {fresh.toString()}")
    if not fs.rename(fresh, target):
        raise OSError(f"cannot move the new table from {fresh.toString()} to {path}")
    return aside.toString() if replaced else None


def _csv_writer(df: DataFrame):
    # Quote with doubled quotes and keep spaces: the defaults would escape
    # with a backslash and trim padded names.
    return (df.write.mode("overwrite").option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd"))


def write_dimension_csv(df: DataFrame, path: str) -> int:
    """Write a small dimension as headered CSV and return its row count.

    The count is gathered by an ``Observation`` during the write itself, so
    the data is computed once.
    """
    stats = Observation("dimension_rows")
    _csv_writer(df.observe(stats, F.count(F.lit(1)).alias("rows"))).csv(path)
    return int(stats.get["rows"])


def write_export_csv(df: DataFrame, path: str) -> None:
    """Write a headered, comma-separated export (a folder of part files)."""
    _csv_writer(df).csv(path)
