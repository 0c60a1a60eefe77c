"""Shards that all carry the corpus mixture: proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked; a row's place
in the whole corpus follows its fractional rank ``(rank - 1/2) / rows of the
source``, so any stretch of the order holds every source in proportion. The
order is cut into shards whose row counts differ by one at most.

Neither ranking puts a source, or the corpus, in one task: rows are first dealt
into slices of their sort key (hash values and fractional ranks are both spread
evenly), ranked within the slice, and shifted by the rows of the slices before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank(rows: DataFrame, within: list[str], slice_of: Column, order: list[str]) -> DataFrame:
    """Add ``rank`` (from 1, in the order of ``order``) and ``n`` (rows) within the columns ``within``.

    ``slice_of`` must not decrease along ``order``; its values bound the size of the summary
    that one task orders.
    """
    rows = rows.withColumn("slice", slice_of)
    keys = [*within, "slice"]
    group = Window.partitionBy(*(within or [F.lit(0)]))
    before = F.coalesce(F.sum("here").over(group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = rows.groupBy(*keys).agg(F.count("*").alias("here")).select(
        *keys, before.alias("before"), F.sum("here").over(group).alias("n")
    )
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("local", local)
        .join(slices, keys)
        .withColumn("rank", F.col("before") + F.col("local"))
        .drop("slice", "local", "before")
    )


def interleave(docs: DataFrame, shards: int = 40, seed: int = 7, slices: int = 4096) -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` shards.

    Reads ``doc_id``, ``source`` and ``text``; other columns may have any name. Rows without a
    source form a source of their own. Repeated rows each get a place. With fewer rows than
    shards, some shards stay empty.

    Columns: ``doc_id, source, size`` (UTF-8 bytes of the text plus 16 for its record header),
    ``text_crc32, shard, slot`` (order within the shard, gapless from 0).
    """
    rows = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("shuffled"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    # The hash is spread over all 64-bit integers: its share of that range, in slices.
    hash_slice = F.floor((F.col("shuffled") / 2.0**64 + 0.5) * slices)
    ranked = _rank(rows, ["stratum"], hash_slice, ["shuffled", "doc_id", "text_crc32"])
    placed = ranked.withColumn("place", (F.col("rank") - 0.5) / F.col("n")).drop("rank", "n")
    ordered = _rank(placed, [], F.floor(F.col("place") * slices), ["place", "stratum", "shuffled", "doc_id", "text_crc32"])
    shard = F.floor((F.col("rank") - 1) * shards / F.col("n"))
    first = F.ceil(F.col("shard") * F.col("n") / shards)
    return ordered.withColumn("shard", shard).select(
        "doc_id", "source", "size", "text_crc32", F.col("shard").cast("int"), (F.col("rank") - 1 - first).alias("slot")
    )


def write_shards(docs: DataFrame, places: DataFrame, path: str) -> None:
    """Write the documents to ``path/shard=N``, each shard's rows in slot order.

    ``docs`` needs unique ids; its columns are stored with ``slot``. Every shard is written by
    several tasks when it is large, each holding a stretch of its slots.
    """
    placed = docs.join(places.select("doc_id", "shard", "slot"), "doc_id")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
