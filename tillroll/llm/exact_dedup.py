"""Exact duplicates: rows grouped by a 128-bit content hash, compared byte by byte within a group.

Texts are equal when their bytes are; a null text counts as the empty one. The
grouping keys are the hash and the text itself, so two texts that share a hash
stay apart, and because copies are combined before the shuffle a text repeated
millions of times sends one row per input partition. Only ids and hashes are
joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEXT_KEYS = ["digest", "text_sha256"]


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its group, the group's size and whether the row stays.

    Reads ``doc_id`` and ``text`` only, so other columns may have any name. Of
    equal texts the row with the largest ``doc_id`` stays; of rows that repeat
    that id as well, exactly one. A null id is smaller than any other.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.md5("text").alias("digest")
    groups = (
        texts.groupBy(digest, "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = texts.select("doc_id", digest, F.sha2("text", 256).alias("text_sha256"))
    repeat = F.row_number().over(Window.partitionBy(*TEXT_KEYS, "doc_id").orderBy("doc_id"))
    return (
        rows.withColumn("repeat", repeat)
        .join(groups, TEXT_KEYS)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            "text_sha256",
        )
    )
