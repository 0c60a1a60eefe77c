"""Byte-pair encoding and decoding with a public vocabulary.

A word's symbols form a doubly linked list. A priority queue holds the possible
merges by rank, then by position; a merge whose symbols have changed since it was
queued is stale and skipped. This takes n log n steps however long the word is.
Decoding joins the vocabulary strings of the ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.token_cache import TextEncoder, read_tokenizer, text_slices

def merge(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply ``merges`` (pair of ids: rank and merged id) to ``symbols``, lowest rank first, leftmost first."""
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size))
    queue = [(*merges[pair], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapify(queue)
    while queue:
        _, merged, left, pair = heappop(queue)
        right = after[left]
        if right >= size or (symbols[left], symbols[right]) != pair:
            continue
        symbols[left], symbols[right] = merged, -1
        after[left] = after[right]
        before[after[left]] = left
        for at, then in ((before[left], left), (left, after[left])):
            if at >= 0 and then < size and (new := (symbols[at], symbols[then])) in merges:
                heappush(queue, (*merges[new], at, new))
    return [symbol for symbol in symbols if symbol >= 0]


class Vocabulary:
    """The merges and strings of a tokenizer definition whose words end in a suffix."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model = content["model"]
        self._ids, self._end = model["vocab"], model["end_of_word_suffix"]
        self._merges = {
            (self._ids[a], self._ids[b]): (rank, self._ids[a + b]) for rank, (a, b) in enumerate(model["merges"])
        }
        strings = {i: s for s, i in self._ids.items()} | {token["id"]: token["content"] for token in content["added_tokens"]}
        self.strings = pa.array([strings.get(i, "") for i in range(max(strings) + 1)])

    def encode(self, words: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each word; characters the vocabulary lacks are left out."""
        for word in words:
            symbols = [*word[:-1], word[-1] + self._end]
            yield merge([self._ids[symbol] for symbol in symbols if symbol in self._ids], self._merges)


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> tuple[Vocabulary, TextEncoder]:
    from tillroll.llm.word_cutter import by_words

    vocabulary = Vocabulary(definition)
    return vocabulary, TextEncoder(by_words(definition, vocabulary.encode))


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the ids of its whole ``text``, an empty array for a null one.

    ``tokenizer`` is the path of a definition; by default the 49k word vocabulary of ``TOKENIZER_DIR``.
    Other columns of ``docs`` may have any name.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            bounds, ids = _vocabulary(definition.value)[1](rows["text"])
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([rows["doc_id"], lists], names=["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, ids`` with ``text``: the vocabulary strings of the ids, separated by a blank."""
    definition = tokens.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = _vocabulary(definition.value)[0].strings
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                rows = batch.slice(row, 500)
                ids = rows["ids"]
                words = pa.LargeListArray.from_arrays(
                    pa.array(ids.offsets.to_numpy().astype(np.int64) - ids.offsets[0].as_py()), strings.take(ids.flatten())
                )
                yield pa.record_batch([rows["doc_id"], ids, pc.binary_join(words, " ")], names=["doc_id", "ids", "text"])

    tokens = tokens.select("doc_id", "ids")
    return tokens.mapInArrow(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
