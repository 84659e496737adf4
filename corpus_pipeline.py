"""A corpus of documents made ready for training, stage after stage.

Each stage takes ``(spark, docs, root)`` and returns a table; it works on all
rows that the stage before it kept. Every stage but the last returns the
columns of ``documents``. The stages' outputs are written as Parquet and read
again, so a lost executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.exact import drop_exact_copies
from aerolith.llm.packing import pack
from aerolith.llm.private import replace_private_data, session_key
from aerolith.llm.quality import keep_good_documents
from aerolith.llm.simhash import drop_near_copies
from aerolith.session import written_table
from aerolith.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with surrogates for personal data, and their new lengths."""
    return replace_private_data(docs, session_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in full training sequences, with their token ids."""
    return pack(docs)


STAGES = [("quality", quality), ("exact copies", exact_copies), ("near copies", near_copies),
          ("private data", private_data), ("packing", packing)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    table = read_table(spark, root, "documents")
    for name, stage in STAGES:
        table = written_table(stage(spark, table, root), name.replace(" ", "-"))
    return table
