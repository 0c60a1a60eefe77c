"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out() -> F.Column:
    """True for the fifth of all ids whose labels no classifier may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: tuple[int, int], longest: int = 200_000) -> pa.Table:
    """``text, label``: up to ``each[v]`` documents labelled ``v`` (0 or 1), always the same ones.

    Ids that are held out, null or unlabelled and texts over ``longest`` bytes are left out, which
    bounds what the driver receives.
    """
    usable = labels.filter(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label")).distinct()
    picked = [
        usable.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for value, size in enumerate(each)
    ]
    # At most sum(each) ids: small enough to send to every executor.
    ids = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") <= longest).join(ids, "doc_id")
    return texts.select("doc_id", "text", "label").limit(sum(each)).toArrow().sort_by("doc_id").select(["text", "label"])
