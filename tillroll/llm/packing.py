"""Training sequences without padding: documents cut by the binary digits of their length.

A document of n tokens becomes n // 2048 pieces of 2048 tokens and one piece for
each binary digit of the rest, longest first. Every piece is a sequence of its
own, so no sequence crosses documents, and sequences of equal length form the
buckets from which a trainer takes its batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.token_cache import id_bytes, library_encoder, read_tokenizer, text_slices, with_end


def piece_lengths(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The piece lengths of documents of ``tokens`` tokens, in order, and the document each belongs to."""
    powers = longest >> np.arange(longest.bit_length())
    counts = np.where(powers == longest, tokens[:, None] // longest, (tokens[:, None] & powers) > 0).astype(np.int64)
    owner = np.repeat(np.arange(len(tokens)), counts.sum(axis=1))
    return np.repeat(np.tile(powers, len(tokens)), counts.ravel()), owner


def pack(docs: DataFrame, longest: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of every document of ``docs``; ``longest`` must be a power of two.

    Reads ``doc_id`` and ``text``; other columns may have any name. Each document ends in
    ``end_id``, so an empty or null text is a single piece of length 1. Repeated rows are packed
    each. Pieces of equal length stand together within an output batch.

    Columns: ``doc_id, start`` (the document's tokens before the piece), ``length, ids``
    (little-endian unsigned 32-bit), ``doc_tokens, sequence_id, offset`` (always 0).
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            bounds, ids = with_end(*library_encoder(definition.value)(rows["text"]), end_id)
            tokens = np.diff(bounds)
            lengths, owner = piece_lengths(tokens, longest)
            starts = np.cumsum(lengths) - lengths
            order = np.argsort(-lengths, kind="stable")
            pieces = id_bytes(ids, np.cumsum(lengths)).take(pa.array(order))
            owner, starts = owner[order], starts[order]
            yield pa.record_batch(
                [
                    rows["doc_id"].take(pa.array(owner)),
                    pa.array(starts - bounds[owner]),
                    pa.array(lengths[order]),
                    pieces,
                    pa.array(tokens[owner]),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.mapInArrow(run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store the sequences under ``path/length=N``, a folder for each length."""
    pieces.write.partitionBy("length").parquet(path)
