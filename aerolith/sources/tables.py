"""Readers for the tables the jobs consume.

Parquet tables are read lazily so Catalyst pushes filters and the column
projection into the scan. CSV input is always read as text and selected by
header name: inferring types would strip the leading zeros of station ids and
postcodes, and a declared schema would bind by position instead of by name.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.schema import READING_COLUMNS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """The landed readings, restricted to the columns the jobs know."""
    return read_table(spark, root, "readings").select(*READING_COLUMNS)


def read_raw_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a headered CSV as all-text columns, picked by name.

    Header names are trimmed and lower-cased; columns not in ``columns`` are
    dropped and missing ones come back as NULL text.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("multiLine", True).option("escape", '"').csv(path))
    df = normalize_headers(df)
    if columns is None:
        return df
    have = set(df.columns)
    return df.select(*[F.col(c) if c in have else F.lit(None).cast("string").alias(c)
                       for c in columns])


RECORD_COL = "damaged_record"


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of headered CSV files as text columns, damaged ones marked.

    Adds ``n_fields``, ``problem`` (``missing fields``, ``extra fields`` or NULL)
    and ``damaged_record``, the text of a record with a problem. Files are split among tasks, except for those with line
    breaks inside quotes: where a record begins can only be told from their start.
    """
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    whole = {row[0] for row in lines.filter(quotes % 2 == 1).select(F.input_file_name()).distinct().collect()}
    files = lines.inputFiles()
    if not files:
        raise FileNotFoundError(f"no CSV files in {path}")
    header = spark.read.option("header", True).option("escape", '"').csv(unquote(files[0])).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*header, RECORD_COL]])
    # Fields can be counted only if all columns are parsed.
    reader = (spark.read.schema(schema).option("header", True).option("columnPruning", False).option("enforceSchema", False)
              .option("escape", '"').option("columnNameOfCorruptRecord", RECORD_COL)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    parts = [reader.option("multiLine", wrapped).csv([unquote(f) for f in files if (f in whole) == wrapped])
             for wrapped in (False, True) if any((f in whole) == wrapped for f in files)]
    width = len(header)
    fields = F.coalesce(field_count(F.col(RECORD_COL)), F.lit(width)).cast("int")
    problem = F.when(fields < width, "missing fields").when(fields > width, "extra fields")
    return normalize_headers(reduce(DataFrame.unionByName, parts)).withColumns(
        {"n_fields": fields, "problem": problem})


def field_count(record: Column) -> Column:
    """Fields of a CSV record; commas inside quotes don't separate fields."""
    bare = F.regexp_replace(record, '"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def normalize_headers(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Trim and lower-case column names; raise ``ValueError`` if a required one is missing."""
    out = df.toDF(*[c.strip().lower() for c in df.columns])
    for name in required or []:
        if name not in out.columns:
            raise ValueError(f"input must contain a {name} column")
    return out


def recast_key(df: DataFrame, key: str = "stationid") -> DataFrame:
    """The key cast to text and moved first; every other column kept in order."""
    return df.select(F.col(key).cast("string").alias(key), *[c for c in df.columns if c != key])


def read_dimension_csv(spark: SparkSession, path: str, schema: dict[str, str]) -> DataFrame:
    """Read a headered dimension CSV as text, then cast each named column."""
    df = read_raw_csv(spark, path, list(schema))
    return df.select(*[F.col(c).cast(t).alias(c) if t != "string" else F.col(c)
                       for c, t in schema.items()])


def read_export(spark: SparkSession, path: str, n: int = 2,
                order_by: list[str] | None = None) -> DataFrame:
    """Read back an exported CSV as text; return ``n`` rows (ordered when asked)."""
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("escape", '"').option("multiLine", True).csv(path))
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has too few splits.

    A single large file with one row group is read by one task; for per-row
    heavy work (text typing) that task would do everything. The partition
    count is known from planning alone. Inputs that already have enough
    splits are returned unchanged, so no shuffle is added at scale.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
