"""Text quality by the votes of the most similar labelled documents.

Words and runs of signs are hashed, weighted by rarity and projected on the main
directions of a bounded labelled sample (latent semantic analysis, computed in
numpy). The sample's vectors go to every task; each document is compared with all
of them, block by block, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashed_words import Runs
from tillroll.llm.labelled_sample import held_out, labelled_sample
from tillroll.llm.token_cache import text_slices

BITS, DIRECTIONS, NEIGHBOURS = 15, 32, 15
SAMPLE = (1500, 3000)  # most documents that may vote: poor, good
PREDICTED_FROM = 0.3
REPEATS = 3  # the last buckets count words that repeat the one, two or three words before


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the texts and a bucket per word or run of signs; a word that repeats a recent one has its own bucket."""
    runs = Runs(texts, signs=True, lower=False)
    buckets = np.minimum(runs.buckets(BITS), (1 << BITS) - REPEATS - 1)
    found = buckets.copy()
    for back in range(1, REPEATS + 1):
        again = np.flatnonzero(buckets[back:] == buckets[:-back]) + back
        found[again] = (1 << BITS) - back
    return runs.bounds, found


def _sums(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` per text, each scaled to length 1; zero without rows."""
    sums = np.zeros((len(bounds) - 1, values.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        sums[full] = np.add.reduceat(values, bounds[full], axis=0)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)


@dataclass
class Voters:
    """``projection`` of each bucket, and the labelled ``vectors`` with their ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, texts: pa.Array, block: int = 256) -> np.ndarray:
        """The weighted share of good neighbours; the share of good voters for a text like none of them."""
        bounds, buckets = _buckets(texts)
        vectors = _sums(bounds, self.projection[buckets])
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        scores = np.full(len(vectors), usual)
        nearest = min(NEIGHBOURS, len(self.labels))
        if not nearest:
            return scores
        for at in range(0, len(vectors), block):
            cosines = vectors[at : at + block] @ self.vectors.T
            chosen = np.argpartition(cosines, -nearest, axis=1)[:, -nearest:]
            weights = np.maximum(np.take_along_axis(cosines, chosen, axis=1), 0).astype(np.float64) ** 4
            total = weights.sum(axis=1)
            votes = (weights * self.labels[chosen]).sum(axis=1)
            scores[at : at + block] = np.where(total > 0, votes / np.maximum(total, 1e-300), usual)
        return scores


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 0, rounds: int = 4, block: int = 256) -> Voters:
    """Find the main directions of the labelled texts by repeated projection, and place the texts in them."""
    size, count = 1 << BITS, len(labels)
    # Intermediate arrays are many times the size of the texts, so a few texts are looked at together.
    parts = [_buckets(texts.slice(at, block)) for at in range(0, count, block)]
    bounds = np.cumsum(np.concatenate([[0], *(np.diff(part[0]) for part in parts)])).astype(np.int64)
    buckets = np.concatenate([np.zeros(0, np.int64), *(part[1] for part in parts)])
    pairs, times = np.unique(np.repeat(np.arange(count), np.diff(bounds)) * size + buckets, return_counts=True)
    text, bucket = pairs >> BITS, pairs & (size - 1)
    rarity = np.log((1 + count) / (1 + np.bincount(bucket, minlength=size))).astype(np.float32)
    weight = times * rarity[bucket]
    weight = weight / np.sqrt(np.maximum(np.bincount(text, weight**2, minlength=max(1, count)), 1e-12))[text]
    basis = np.random.default_rng(seed).normal(size=(size, DIRECTIONS + 8))

    def times_matrix(rows: np.ndarray, columns: np.ndarray, height: int, other: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(rows, weight * other[columns, k], minlength=height) for k in range(other.shape[1])], axis=1)

    for _ in range(rounds if count else 0):
        basis = np.linalg.qr(times_matrix(bucket, text, size, times_matrix(text, bucket, count, basis)))[0]
    if count:
        # Turn the basis so that its first columns are the strongest directions.
        strength, turn = np.linalg.eigh(np.cov(times_matrix(text, bucket, count, basis).T, bias=True) if count > 1 else np.eye(basis.shape[1]))
        basis = basis @ turn[:, np.argsort(-strength)]
    projection = (rarity[:, None] * basis[:, :DIRECTIONS]).astype(np.float32)
    vectors = [np.zeros((0, DIRECTIONS), np.float32), *(_sums(own, projection[found]) for own, found in parts)]
    return Voters(projection, np.concatenate(vectors), labels.astype(np.float64))


def score(docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> DataFrame:
    """Let the labelled rows of ``docs`` vote on the whole text of every row.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null is unlabelled). Of ``docs``, ``doc_id`` and
    ``text`` are read; other columns may have any name. An empty or null text resembles no voter and
    gets the voters' mean; without voters every score is one half.

    Columns: ``doc_id, held_out, score, predicted`` (1 from a score of 0.3: poor text needs a clear vote).
    """
    learned = labelled_sample(docs, labels, "quality", sample)
    texts = learned["text"].combine_chunks() if len(learned) else pa.array([], pa.string())
    voters = docs.sparkSession.sparkContext.broadcast(fit(texts, learned["label"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 1 << 20):
            yield pa.record_batch([rows["doc_id"], pa.array(voters.value.score(rows["text"]))], names=["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    scored = docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted")
    )
