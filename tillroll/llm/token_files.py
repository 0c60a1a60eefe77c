"""Token ids of a corpus in compact files, in document order, and back.

The documents are dealt to tasks by ranges of their id. A task gathers the tokens
of successive documents into sections; a section is a frequency table and the
blocks coded with it (see :mod:`tillroll.llm.rans`), and decodes without any other.
Sections are stored as rows of a Parquet table, so that writing survives lost
tasks and works on any file system Spark knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import rans
from tillroll.llm.token_cache import id_bytes, library_encoder, read_tokenizer, text_slices, with_end

# Tokens after which a section, or a block in it, is closed; the document at hand is always finished.
SECTION, BLOCK = 2 << 20, 1 << 20


def _section(part: int, number: int, before: int, doc_ids: list[pa.Array], lengths: list[np.ndarray], ids: list[np.ndarray]):
    """One row of the file table."""
    tokens, ends = np.concatenate(ids), np.cumsum(np.concatenate(lengths))
    table = rans.Table.of(tokens)
    # Blocks end with the first document that ends at or beyond each multiple of the block length.
    cuts = np.unique(ends[np.searchsorted(ends, np.arange(BLOCK, ends[-1] + BLOCK, BLOCK).clip(max=ends[-1]))])
    blocks = [rans.encode_block(tokens[a:b], table) for a, b in pairwise([0, *cuts.tolist()])]
    return pa.record_batch(
        [
            pa.array([part]),
            pa.array([number]),
            pa.array([before]),
            pa.array([len(tokens)]),
            pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.concat_arrays(doc_ids)),
            pa.array([np.concatenate(lengths)]),
            pa.array([table.to_bytes()], pa.binary()),
            pa.array([blocks], pa.list_(pa.binary())),
        ],
        names=["part", "section", "tokens_before", "n_tokens", "doc_ids", "lengths", "shares", "blocks"],
    )


def write(docs: DataFrame, path: str, end_id: int = 1, tokenizer: str | None = None) -> None:
    """Store the token ids of every document of ``docs``, each followed by ``end_id``, under ``path``.

    Reads ``doc_id`` and ``text``; other columns may have any name. Documents stand in ascending
    order of their id, those without one first and equal ids in the order of their texts' hashes;
    a null text has the end id alone. An existing ``path`` is an error.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for rows in text_slices(batches):
            bounds, ids = with_end(*library_encoder(definition.value)(rows["text"]), end_id)
            for gathered, new in zip(held, (rows["doc_id"], np.diff(bounds), ids)):
                gathered.append(new)
            size += len(ids)
            if size >= SECTION:
                yield _section(part, number, before, *held)
                number, before, size, held = number + 1, before + size, 0, ([], [], [])
        if size:
            yield _section(part, number, before, *held)

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"part long, section long, tokens_before long, n_tokens long, doc_ids array<{kind}>, lengths array<long>, "
        "shares binary, blocks array<binary>"
    )
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document stored under ``path``.

    ``start`` counts the tokens of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers. Sections decode in parallel; a damaged one is an error.
    """
    stored = spark.read.parquet(path)
    # One row of 16 bytes per writing task, not per document, is put in order here and sent to every task:
    # as many as the writing job had partitions. The sections themselves stay where they are.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    sections = stored.join(F.broadcast(parts.select("part", before.alias("parts_before"))), "part").select(
        (F.col("parts_before") + F.col("tokens_before")).alias("start"), "doc_ids", "lengths", "shares", "blocks"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, shares, blocks = (column[row] for column in batch.columns)
                table = rans.Table.from_bytes(shares.as_py())
                owners = rans.share_owners(table)
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                done = 0
                for block in blocks:
                    ids = rans.decode_block(block.as_py(), table, owners)
                    first, last = np.searchsorted(ends, [done, done + len(ids)], side="right")
                    yield pa.record_batch(
                        [
                            doc_ids.values.slice(int(first), int(last - first)),
                            pa.array(start.as_py() + ends[first:last] - lengths[first:last]),
                            id_bytes(ids, ends[first:last] - done),
                        ],
                        names=["doc_id", "start", "ids"],
                    )
                    done += len(ids)

    return sections.mapInArrow(run, f"doc_id {stored.schema['doc_ids'].dataType.elementType.simpleString()}, start long, ids binary")
