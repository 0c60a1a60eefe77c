"""Encode texts to token ids inside Python tasks, each distinct stretch of text once.

No tokenizer used here lets a token span ASCII white space, so a text's ids are
those of the stretches between white space, one after another. Arrow splits and
numbers the stretches of a batch; only those not met lately are encoded.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART = 10_000  # strings encoded in one call
IDS = pa.large_list(pa.uint32())


def read_tokenizer(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer: the file at ``path``, or ``name`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches with a string column ``text`` into runs of rows of about ``limit`` bytes, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.LargeListArray:
    """Cut ``ids`` into lists of ``lengths``."""
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int64()), pa.array(ids, pa.uint32()))


class TextEncoder:
    """Token ids of whole texts from those of their stretches without white space.

    ``encode`` takes an array of distinct strings and returns a list of ids for each. Strings are
    remembered in Arrow arrays; beyond ``limit`` bytes, those not asked for since the last time are
    forgotten, which bounds memory and changes no result.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.LargeListArray], limit: int = 32 << 20):
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self._strings, self._ids, self._used = pa.array([], pa.string()), pa.array([], IDS), np.zeros(0, bool)

    def _lookup(self, strings: pa.Array) -> pa.LargeListArray:
        at = pc.index_in(strings, value_set=self._strings)
        unknown = pc.is_null(at)
        missing = strings.filter(unknown)
        place = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        place[unknown.to_numpy(zero_copy_only=False)] = len(self._strings) + np.arange(len(missing))
        found = [self._encode(missing.slice(start, PART)) for start in range(0, len(missing), PART)]
        self._strings, self._ids = pa.concat_arrays([self._strings, missing]), pa.concat_arrays([self._ids, *found])
        self._used = np.concatenate([self._used, np.zeros(len(missing), bool)])
        self._used[place] = True
        ids = self._ids.take(pa.array(place))
        if self._strings.nbytes + self._ids.nbytes > self._limit:
            used = pa.array(self._used)
            self._strings, self._ids = self._strings.filter(used), self._ids.filter(used)
            self._used = np.zeros(len(self._strings), bool)
            if self._strings.nbytes + self._ids.nbytes > self._limit // 2:
                self._forget()
        return ids

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids start and end (one number more than texts), and all ids. Null is empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        # The pieces around white space at a text's edges are empty strings, which have no ids.
        ids = self._lookup(words.dictionary).take(words.indices)
        starts = ids.offsets.to_numpy()
        bounds = split.offsets.to_numpy()
        found = starts[bounds - bounds[0]] - starts[0], ids.flatten().to_numpy()
        # Workers outlive their tasks; what this text needed goes back to the machine.
        del split, words
        pa.default_memory_pool().release_unused()
        return found


# Strings of these signs keep their letters apart from case, whatever the normalisation.
PLAIN = r"^[!-~¡-¬®-ÿŒœ]+$"
# Contractions, letters, single digits, the rest: the 49k word vocabulary's own pattern.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def library_strings(definition: str) -> Callable[[pa.Array], pa.LargeListArray]:
    """The tokenizers library's ids of strings without white space.

    Plain strings go through it as one text, which is faster than a call's overhead for each. Every
    word's last id, and no other, carries the suffix; the word pattern tells how many words, and so
    which ids, belong to each string.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = tokenizer.model.end_of_word_suffix
    last = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), bool)
    last[[i for string, i in tokenizer.get_vocab(with_added_tokens=False).items() if string.endswith(suffix)]] = True

    def each(strings: pa.Array) -> pa.LargeListArray:
        found = [e.ids for e in tokenizer.encode_batch_fast(strings.to_pylist(), add_special_tokens=False)]
        return pa.array(found, IDS)

    def joined(strings: pa.Array) -> pa.LargeListArray:
        words = pc.count_substring_regex(pc.utf8_lower(strings), WORDS).to_numpy()
        ids = np.array(tokenizer.encode_batch_fast([" ".join(strings.to_pylist())], add_special_tokens=False)[0].ids, np.uint32)
        word_ends = np.flatnonzero(last[ids]) + 1
        if len(word_ends) != words.sum():
            return each(strings)
        return id_lists(ids, np.diff(word_ends[np.cumsum(words) - 1], prepend=0))

    def encode(strings: pa.Array) -> pa.LargeListArray:
        plain = pc.and_not(pc.match_substring_regex(strings, PLAIN), pc.match_substring(strings, "<|"))
        if not plain.true_count:
            return each(strings)
        parts = [joined(strings.filter(plain)), each(strings.filter(pc.invert(plain)))]
        chosen = plain.to_numpy(zero_copy_only=False)
        place = np.where(chosen, np.cumsum(chosen) - 1, len(parts[0]) + np.cumsum(~chosen) - 1)
        return pa.concat_arrays(parts).take(pa.array(place))

    return encode


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> TextEncoder:
    """A worker's encoder that asks the tokenizers library, without special tokens around a text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(library_strings(definition))


def with_end(bounds: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return bounds + np.arange(len(bounds)), np.insert(ids, bounds[1:], end_id)


def id_bytes(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``ids`` up to each of ``ends``, as little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
