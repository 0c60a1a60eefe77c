"""Toxicity by a small convolutional network over hashed word embeddings.

A word's vector is the sum of three learned vectors: of the word, of its first
four bytes and of its first six, so inflected forms are known by their stem.
Filters one, two and three words wide slide over the whole text, each keeps its
highest response, and a linear layer turns these into a score. The network is
trained in numpy on a bounded sample; a threshold for each language, found on
documents kept apart from training, is moved to a score of one half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashed_words import Runs
from tillroll.llm.labelled_sample import held_out, labelled_sample
from tillroll.llm.token_cache import text_slices

BITS, WIDTH, FILTERS, SPANS = 19, 8, 4, (1, 2, 3)
BLOCK = 1 << 19  # bytes or words of the sample looked at together, as intermediate arrays are many times their size
SAMPLE = (6000, 2500)  # most documents to learn from: not toxic, toxic

# Frequent words by which a text's language is told.
COMMON_WORDS = {
    "en": "the of and to that is for was with this it by are",
    "fr": "le les des est une dans pour qui du et un au par",
    "de": "der die und das ist nicht den ein zu mit von dem auf",
    "es": "el los las por para con una del se y su no al",
}


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the texts and, for each word, the rows of its three vectors. Each text is followed by two blanks (row 0)."""
    runs = Runs(texts)
    rows = np.stack([runs.buckets(BITS), runs.buckets(BITS, 4), runs.buckets(BITS, 6)], axis=1)
    gap = max(SPANS) - 1
    bounds = runs.bounds + gap * np.arange(len(runs.bounds))
    padded = np.zeros((len(rows) + gap * len(texts), 3), np.int64)
    padded[np.arange(len(rows)) + gap * np.repeat(np.arange(len(texts)), np.diff(runs.bounds))] = np.maximum(rows, 1)
    return bounds, padded


def _blocks(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Neighbouring texts, from one up to another, that together have about ``BLOCK`` of what ``sizes`` counts."""
    cuts = (np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK)) + 1).tolist()
    return list(zip([0, *cuts], [*cuts, len(sizes)])) if len(sizes) else []


def _sample_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_features`, found block by block."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    # A word and what parts it from the next take two bytes or more; memory that no row is written to isn't used.
    rows = np.empty((int(lengths.sum()) // 2 + (1 + max(SPANS)) * len(texts), 3), np.int32)
    edges = np.zeros(len(texts) + 1, np.int64)
    for at, end in _blocks(lengths):
        bounds, found = _features(texts.slice(at, end - at))
        edges[at : end + 1] = edges[at] + bounds
        rows[edges[at] : edges[end]] = found
    return edges, rows[: edges[-1]]


def _languages(bounds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The language with most common words in each text, from 1; 0 if it has none."""
    table = np.zeros(1 << BITS, np.int8)
    for number, words in enumerate(COMMON_WORDS.values(), 1):
        table[np.maximum(Runs(pa.array(words.split())).buckets(BITS), 1)] = number
    found = table[rows[:, 0]]
    at = np.flatnonzero(found)
    text = np.searchsorted(bounds, at, side="right") - 1
    size = len(COMMON_WORDS) + 1
    return np.bincount(text * size + found[at], minlength=size * (len(bounds) - 1)).reshape(-1, size).argmax(axis=1)


@dataclass
class Network:
    """The trained parameters; ``thresholds[0]`` serves texts of no known language."""

    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    output: np.ndarray
    shift: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(COMMON_WORDS) + 1))

    def responses(self, words: np.ndarray, span: int) -> np.ndarray:
        """Each filter's response at every place; those at the last ``span - 1`` places are incomplete."""
        out = words @ self.filters[span][0] + self.biases[span]
        for step in range(1, span):
            out[:-step] += words[step:] @ self.filters[span][step]
        return out

    def logits(self, bounds: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The score before the thresholds; a text without words has no response at all."""
        texts = len(bounds) - 1
        pooled = np.zeros((texts, len(SPANS) * FILTERS), np.float32)
        gap = max(SPANS) - 1
        full = np.flatnonzero(np.diff(bounds) > gap)
        if len(full):
            words = self.vectors[rows[:, 0]] + self.vectors[rows[:, 1]] + self.vectors[rows[:, 2]]
            cuts = np.stack([bounds[full], bounds[full + 1] - gap], axis=1).ravel()
            for n, span in enumerate(SPANS):
                highest = np.maximum.reduceat(self.responses(words, span), cuts, axis=0)[::2]
                pooled[full, n * FILTERS : (n + 1) * FILTERS] = np.maximum(highest, 0)
        return pooled @ self.output + self.shift

    def score(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1; one half is the threshold of the text's language."""
        bounds, rows = _features(texts)
        return 1 / (1 + np.exp(-np.clip(self.logits(bounds, rows) - self.thresholds[_languages(bounds, rows)], -30, 30)))


def _start(bounds: np.ndarray, rows: np.ndarray, toxic: np.ndarray, used: np.ndarray, random: np.random.Generator) -> Network:
    """Vectors that begin with how much more often toxic texts among ``used`` have a word; unseen words stay at zero."""
    labels = np.full(len(toxic), -1)
    labels[used] = toxic[used]
    seen = [np.zeros(1 << BITS), np.zeros(1 << BITS)]
    for at, end in _blocks(np.diff(bounds)):
        text = np.repeat(np.arange(at, end), np.diff(bounds[at : end + 1]))
        for column in rows[bounds[at] : bounds[end]].T:
            pairs = np.unique(text * (1 << BITS) + column)
            for label in (0, 1):
                seen[label] += np.bincount(pairs[labels[pairs >> BITS] == label] & ((1 << BITS) - 1), minlength=1 << BITS)
    share = [(seen[label] + 0.5) / (np.sum(labels == label) + 1) for label in (0, 1)]
    odds = np.where(seen[0] + seen[1] > 2, np.log(share[1] / share[0]), 0)
    vectors = np.empty((1 << BITS, WIDTH), np.float32)
    for part in np.split(vectors, 16):
        part[:] = random.normal(0, 0.02, part.shape)
    vectors[:, 0] = np.clip(odds, -2, 4) / 4
    vectors[seen[0] + seen[1] == 0] = 0
    vectors[0] = 0
    filters = {span: random.normal(0, 0.1, (span, WIDTH, FILTERS)).astype(np.float32) for span in SPANS}
    for span in SPANS:
        filters[span][:, 0] += 1 / span
    biases = {span: np.full(FILTERS, -0.5, np.float32) for span in SPANS}
    return Network(vectors, filters, biases, np.full(len(SPANS) * FILTERS, 0.3, np.float32), -1.0)


def _learn(net: Network, bounds: np.ndarray, rows: np.ndarray, toxic: np.ndarray, chosen: np.ndarray, rate: float) -> None:
    """One gradient step on the texts ``chosen``; only the places with the highest response learn."""
    gap = max(SPANS) - 1
    spans = [np.arange(bounds[t], bounds[t + 1]) for t in chosen]
    part = rows[np.concatenate(spans)]
    ends = np.cumsum([len(s) for s in spans])
    words = net.vectors[part].sum(axis=1)
    words[part[:, 0] == 0] = 0
    best, height = [], []
    for span in SPANS:
        out = net.responses(words, span)
        at = np.array([e - len(s) + out[e - len(s) : e - gap].argmax(axis=0) for s, e in zip(spans, ends)])
        best.append(at)
        height.append(np.take_along_axis(out, at, axis=0))
    pooled = np.maximum(np.concatenate(height, axis=1), 0)
    error = 1 / (1 + np.exp(-np.clip(pooled @ net.output + net.shift, -30, 30))) - toxic[chosen]
    error = (error / len(chosen)).astype(np.float32)
    back = error[:, None] * net.output * (pooled > 0)
    net.output -= rate * (error @ pooled)
    net.shift -= rate * float(error.sum())
    for n, span in enumerate(SPANS):
        slope = back[:, n * FILTERS : (n + 1) * FILTERS]
        for step in range(span):
            at = best[n] + step
            to_words = slope[..., None] * net.filters[span][step].T
            net.filters[span][step] -= rate * np.einsum("tfw,tf->wf", words[at], slope)
            for column in part[at].reshape(-1, 3).T:
                np.subtract.at(net.vectors, column, rate * to_words.reshape(-1, WIDTH))
        net.biases[span] -= rate * slope.sum(axis=0)
    net.vectors[0] = 0


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 800, rate: float = 0.5, batch: int = 64, seed: int = 0) -> Network:
    """Fit a network to labelled texts in about ``steps`` steps; with only one label present, every text scores as that one."""
    random = np.random.default_rng(seed)
    bounds, rows = _sample_features(texts)
    usable = np.flatnonzero(np.diff(bounds) > max(SPANS) - 1)
    random.shuffle(usable)
    apart, used = usable[: len(usable) // 5], usable[len(usable) // 5 :]
    if len(np.unique(toxic[used])) < 2:
        empty = {span: np.zeros((span, WIDTH, FILTERS), np.float32) for span in SPANS}
        flat = Network(np.zeros((1 << BITS, WIDTH), np.float32), empty, {s: np.zeros(FILTERS, np.float32) for s in SPANS}, np.zeros(len(SPANS) * FILTERS))
        flat.shift = 5.0 if len(used) and toxic[used[0]] else -5.0
        return flat
    net = _start(bounds, rows, toxic, used, random)
    passes = math.ceil(steps * batch / len(used))
    for turn in range(passes):
        random.shuffle(used)
        for at in range(0, len(used), batch):
            _learn(net, bounds, rows, toxic, used[at : at + batch], rate / (1 + 5 * turn / passes))
    logits, languages = np.zeros(len(toxic)), np.zeros(len(toxic), np.int64)
    for at, end in _blocks(np.diff(bounds)):
        part = bounds[at : end + 1] - bounds[at], rows[bounds[at] : bounds[end]]
        logits[at:end], languages[at:end] = net.logits(*part), _languages(*part)
    net.thresholds[:] = _threshold(logits[apart], toxic[apart], 0.0)
    for language in range(1, len(net.thresholds)):
        own = apart[languages[apart] == language]
        net.thresholds[language] = _threshold(logits[own], toxic[own], net.thresholds[0])
    return net


def _threshold(logits: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """Halfway across the widest gap among the cuts with fewest errors; ``default`` with under ten texts of a label."""
    if min(np.sum(toxic == 0), np.sum(toxic == 1)) < 10:
        return default
    order = np.argsort(logits, kind="stable")
    values, labels = logits[order], toxic[order]
    errors = np.cumsum(labels) + np.sum(labels == 0) - np.cumsum(labels == 0)
    gaps = np.where(errors[:-1] == errors[:-1].min(), np.diff(values), -1)
    at = int(gaps.argmax())
    return float((values[at] + values[at + 1]) / 2)


def score(docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> DataFrame:
    """Train on the labelled rows of ``docs`` and score the whole text of every row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is unlabelled). Of ``docs``, ``doc_id`` and
    ``text`` are read; other columns may have any name. An empty or null text gets the score of a text in
    which nothing was found.

    Columns: ``doc_id, held_out, score, predicted`` (1 from a score of one half).
    """
    learned = labelled_sample(docs, labels, "toxic", sample)
    texts = learned["text"].combine_chunks() if len(learned) else pa.array([], pa.string())
    network = docs.sparkSession.sparkContext.broadcast(train(texts, learned["label"].to_numpy().astype(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 1 << 20):
            found = network.value.score(rows["text"]).astype(np.float64)
            yield pa.record_batch([rows["doc_id"], pa.array(found)], names=["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    scored = docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
