"""Rearrange documents so that a model learns to fill in their middle.

A document is cut in two places and written with marks, either as prefix, suffix,
middle or as suffix, prefix, middle. Cuts fall on the ends of its units (words with
the white space before them, or characters). Those ends form a set of byte offsets
in containers of 2**16 values, each stored in the smallest of three ways; the n-th
end is found by the containers' running counts and a search within one container.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.token_cache import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class OffsetSet:
    """An ascending set of offsets that answers which is the n-th."""

    def __init__(self, offsets: np.ndarray):
        high = offsets >> 16
        cuts = np.flatnonzero(np.diff(high)) + 1
        starts = np.concatenate([[0], cuts]) if len(offsets) else cuts
        self._before = np.append(starts, len(offsets))
        self._high = high[starts]
        self.containers = [self._store(part) for part in np.split((offsets & 0xFFFF).astype(np.uint16), cuts)[: len(starts)]]

    @staticmethod
    def _store(low: np.ndarray) -> tuple[str, np.ndarray]:
        """The smallest of: 2 bytes a value, 4 bytes a run of successive values, or 8192 bytes of bits."""
        firsts = np.concatenate([[0], np.flatnonzero(np.diff(low) != 1) + 1])
        if 4 * len(firsts) < min(2 * len(low), 8192):
            return "runs", np.stack([low[firsts], np.diff(firsts, append=len(low)) - 1]).astype(np.uint16)
        if len(low) <= 4096:
            return "array", low
        bits = np.zeros(1 << 16, np.uint8)
        bits[low] = 1
        return "bitmap", np.packbits(bits, bitorder="little").view(np.uint64)

    def __len__(self) -> int:
        return int(self._before[-1])

    def select(self, n: int) -> int:
        """The ``n``-th offset, from 0."""
        at = int(np.searchsorted(self._before, n, side="right")) - 1
        rest = n - int(self._before[at])
        kind, data = self.containers[at]
        if kind == "array":
            low = int(data[rest])
        elif kind == "runs":
            ends = np.cumsum(data[1].astype(np.int64) + 1)
            run = int(np.searchsorted(ends, rest, side="right"))
            low = int(data[0, run]) + rest - int(ends[run - 1] if run else 0)
        else:
            ends = np.cumsum(np.bitwise_count(data), dtype=np.int64)
            word = int(np.searchsorted(ends, rest, side="right"))
            bits = np.flatnonzero(np.unpackbits(data[word : word + 1].view(np.uint8), bitorder="little"))
            low = 64 * word + int(bits[rest - int(ends[word - 1] if word else 0)])
        return (int(self._high[at]) << 16) + low


def unit_ends(text: np.ndarray, unit: str) -> np.ndarray:
    """Where the units of a text, given as UTF-8 bytes, end. White space after the last word is a unit of its own."""
    if unit == "word":
        blank = SPACE[text]
        inner = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    else:
        inner = np.flatnonzero((text[1:] & 0xC0) != 0x80) + 1
    return np.append(inner, len(text)) if len(text) else inner


def transform(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, unit: str = "word") -> DataFrame:
    """Cut and rearrange ``rate`` percent of the rows of ``docs``, of these ``suffix_first`` percent with the suffix first.

    Reads ``doc_id`` and ``text``; other columns may have any name. The choice and both cuts depend on
    ``seed`` and ``doc_id`` alone. A null text counts as empty, a null id as an empty one; repeated rows
    are treated alike. Empty texts and those that hold a mark stay plain. ``unit``: word or character.

    Columns: ``doc_id, n`` (units), ``form`` (plain, psm or spm), ``prefix_chars, middle_chars``
    (null where plain), ``text``.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unit must be word or character, not {unit}")
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(doc_id: object, text: bytes) -> tuple[int, str, int | None, int | None, bytes]:
        ends = OffsetSet(unit_ends(np.frombuffer(text, np.uint8), unit))
        n = len(ends)
        digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, two, change, order = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
        if not text or change % 100 >= rate or any(mark in text for mark in marks):
            return n, "plain", None, None, text
        first, second = (ends.select(cut - 1) if cut else 0 for cut in sorted((one % (n + 1), two % (n + 1))))
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        p, s, m = marks
        form, parts = ("spm", (s, suffix, p, prefix, m, middle)) if order % 100 < suffix_first else ("psm", (p, prefix, s, suffix, m, middle))
        return n, form, len(prefix.decode()), len(middle.decode()), b"".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            texts = rows["text"].cast(pa.binary()).to_pylist()
            found = [rearrange(doc_id, text or b"") for doc_id, text in zip(rows["doc_id"].to_pylist(), texts)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]
            yield pa.record_batch([rows["doc_id"], *columns[:-1], columns[-1].cast(pa.string())], names=names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, text string")


def restore(text: Column, form: Column) -> Column:
    """The document as it was before :func:`transform`."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )
