"""The corpus operators applied to an input folder.

Each function takes a session and a folder holding ``documents.parquet``,
``labels.parquet`` and ``conversations.parquet`` and returns one row per
document (or piece, or conversation), with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    chat,
    exact_dedup,
    fill_in_middle,
    filter_audit,
    mixing,
    packing,
    quality_rules,
    quality_votes,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from tillroll.plans.tables import table_path
from tillroll.plans.workspace import run_dir


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of the folder: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(table_path(tables, "documents"))


def trusted_documents(docs: DataFrame, tables: str) -> DataFrame:
    """The documents of ``docs`` that reviewers marked as good.

    Labels grow with the corpus, so they are never sent whole to every task, however few there are.
    """
    labels = docs.sparkSession.read.parquet(table_path(tables, "labels"))
    good = labels.filter("quality = 1").select("doc_id").hint("merge")
    return docs.select("doc_id", "text").join(good, "doc_id", "left_semi")


def quality_rules_report(spark: SparkSession, tables: str) -> DataFrame:
    docs = documents(spark, tables)
    return quality_rules.assess(docs, trusted_documents(docs, tables))


def shard_places(spark: SparkSession, tables: str) -> DataFrame:
    """Places in 40 shards whose row counts differ by one at most; adding a shard deals all rows anew."""
    return sharding.interleave(documents(spark, tables)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return exact_dedup.duplicate_groups(documents(spark, tables))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokens = bpe.decode(bpe.encode(documents(spark, tables)))
    decimals = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(decimals, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    return packing.pack(documents(spark, tables)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files_read_back(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents' token files to a fresh folder and describe what they hold."""
    path = run_dir(spark, "token_files")
    token_files.write(documents(spark, tables), path)
    return token_files.read(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return simhash.near_duplicates(documents(spark, tables), shingle=4, distance=4)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    return toxicity.score(documents(spark, tables), spark.read.parquet(table_path(tables, "labels")))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    return quality_votes.score(documents(spark, tables), spark.read.parquet(table_path(tables, "labels")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` in windows, read them back, and describe each conversation by what was read."""
    windows = chat.read_windows(chat.format_windows(turns))
    kept = F.struct("window", "turns", "learned", F.length("text").alias("chars"))
    whole = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list(kept)).alias("w"))
    read = F.flatten("w.turns")
    learned = F.array_join(F.flatten("w.learned"), "")
    return whole.select(
        "conv_id",
        F.size(read).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.aggregate("w.chars", F.lit(0).cast("long"), lambda a, b: a + b).alias("formatted_chars"),
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The documents mixed so that sources, in order of their names, weigh 5, 2, 1, 5, 2, 1 and so on."""
    docs = documents(spark, tables)
    # One row per source, not per document, is put in order here.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", F.array(F.lit(1), F.lit(5), F.lit(2))[place % 3].alias("weight"))
    return mixing.mix(docs, weights).select("doc_id", "size", "source_size", "target", "taken")


def middles_to_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of the documents rearranged for filling in the middle, and of what they restore to."""
    restored = fill_in_middle.restore(F.col("text"), F.col("form"))
    return fill_in_middle.transform(documents(spark, tables)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def filter_orders(spark: SparkSession, tables: str) -> DataFrame:
    labels = spark.read.parquet(table_path(tables, "labels"))
    return filter_audit.audit_orders(filter_audit.failure_cells(documents(spark, tables), labels))
