"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents the stage before kept, and the folder
of the input tables. All but the last return documents with their columns as they
came; :func:`run` stores every stage's result in the shared folder and goes on from
there. A rejected id goes with all rows that carry it; documents without an id are
told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import exact_dedup, packing, quality_rules, simhash, toxicity
from tillroll.llm.jobs import documents, trusted_documents
from tillroll.plans.tables import table_path
from tillroll.plans.workspace import materialize


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with an id made from the text where a row has none: 2**62 or more, so rows with ids come first."""
    made = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id, as :func:`_named` gives it, isn't rejected.

    Rejected ids grow with the corpus, so they aren't broadcast.
    """
    rows = _named(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    return rows.join(rejected.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select("doc.*")


def follow_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts that are too short, repetitive, or worded unlike trusted text."""
    return _without(docs, quality_rules.assess(_named(docs), trusted_documents(docs, tables)).filter(~F.coalesce("kept", F.lit(False))))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts that the toxicity network marks."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    return _without(docs, toxicity.score(_named(docs), labels).filter("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each text: the one with the largest id."""
    groups = exact_dedup.duplicate_groups(docs)
    copies = groups.filter(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    copies = copies.select(F.col("doc_id").alias("copy_id"), F.col("text_sha256").alias("copy_text")).distinct().hint("merge")
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", text.alias("text_sha256"))
    left = rows.join(copies, F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.col("text_sha256") == F.col("copy_text")), "left_anti")
    # What is left of a text carries one id; rows that repeat it are dropped here.
    repeat = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id"))
    return left.withColumn("repeat", repeat).filter("repeat = 1").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    return _without(docs, simhash.near_duplicates(_named(docs), shingle=4, distance=4).filter("doc_id <> component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the documents into sequences of up to 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", follow_quality_rules),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``tables``; returns the packed sequences as stored."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"corpus_{name}")
    return docs
