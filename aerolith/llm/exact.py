"""Exact de-duplication by a tree of merged digest runs.

Rows are dealt to runs, one for each partition. Inside a run the rows of one text
collapse to one entry: its digest, the identifier to keep and the number of
copies. Then partitions exchange parts of their runs in rounds: each round fixes
a few more bits of the partition number to those of the digest, so a partition
hears from a few partners only, merges what they send, and keeps one verified
entry per digest. After the last round every partition holds one range of
digests. However often a text occurs, a merge sees it once per partner.

Only DataFrame functions are used, so everything runs inside the JVM. A shuffle
does not keep rows in order, so each partition sorts what it received.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.session import written_table
from aerolith.sources.tables import read_table

# Bits of the partition number that one round fixes: 2**3 partners exchange and merge.
ROUND_BITS = 3


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digests(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id, digest, check``: SHA-256 of the normalised text, and a second hash
    with the length, by which every merge verifies that the texts are equal."""
    lowered = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    hashed = docs.select(F.col(id_col).alias("id"), lowered.alias("t"))
    return hashed.select("id", F.unhex(F.sha2("t", 256)).alias("digest"),
                         F.xxhash64("t", F.octet_length("t")).alias("check"))


def merge_runs(table: DataFrame, runs: int | None = None, round_bits: int = ROUND_BITS) -> DataFrame:
    """``digest, check, keep_id, group_size`` for each distinct text of a digest table.

    ``keep_id`` is the largest id among the copies; rows with a NULL id are
    counted, but kept only if no copy has an id. The number of runs is a power
    of two, by default the first that is not below the shuffle partitions.
    """
    runs = runs or int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = (runs - 1).bit_length()
    # The digest range that an entry belongs to, from the first 32 bits.
    home = F.shiftright(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), 32 - bits)
    merged = table.select(F.pmod(F.xxhash64("id"), F.lit(1 << bits)).cast("int").alias("run"),
                          home.cast("int").alias("home"), "digest", "check",
                          F.struct("id").alias("keep"), F.lit(1).cast("long").alias("n"))
    for low in range(-round_bits, bits, round_bits):
        if low >= 0:
            fixed = ((1 << round_bits) - 1 << low) & (1 << bits) - 1
            merged = merged.withColumn("run", F.col("run").bitwiseAND(~fixed).bitwiseOR(
                F.col("home").bitwiseAND(fixed)))
        # Grouping by run needs no further shuffle: a run is a partition.
        merged = merged.repartitionById(1 << bits, "run").groupBy("run", "home", "digest", "check").agg(
            F.max("keep").alias("keep"), F.sum("n").alias("n"))
    return merged.select("digest", "check", F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"))


def exact_groups(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                 runs: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a NULL
    text equals an empty one. Of equal texts the row with the largest id is
    kept. The texts are read once; what follows moves digests only.
    """
    table = written_table(digests(docs, text, id_col), "digests")
    groups = merge_runs(table, runs)
    return table.join(groups, ["digest", "check"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns.

    Ids must be unique. Rows with a NULL id cannot be told apart and all stay.
    """
    groups = exact_groups(docs, text, id_col)
    copies = groups.filter(~F.col("kept")).select(F.col("doc_id").alias(id_col))
    return docs.join(copies, id_col, "left_anti").select(*docs.columns)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Copies among all documents, dropped and kept ones."""
    return exact_groups(read_table(spark, root, "documents"))
