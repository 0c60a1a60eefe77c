"""Cut text into the words that a byte-level BPE vocabulary encodes one by one.

Normalisation, word pattern and byte alphabet are those of the tokenizer's
definition. Text in Latin letters, which normalisation only turns to lower case, is
cut by the pattern directly; any other text goes through the tokenizers library.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from tillroll.llm.token_cache import WORDS, id_lists

PATTERN = regex.compile(WORDS)
LATIN_END = "ɐ"  # below it, no character changes under Unicode normalisation


def byte_alphabet() -> dict[int, str]:
    """A printable character for every byte: itself where it is one, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + n) for n, b in enumerate(others)}


class WordCutter:
    """Words of a text without ASCII white space, as strings of the byte alphabet; special tokens as their ids."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._normalize, self._cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        self._split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._bytes = byte_alphabet()

    def __call__(self, text: str) -> list[str | int]:
        if text.isprintable() and "<|" not in text:
            if text.isascii():
                return PATTERN.findall(text.lower())
            if max(text) < LATIN_END:
                return [word.encode().decode("latin-1").translate(self._bytes) for word in PATTERN.findall(text.lower())]
        words: list[str | int] = []
        for part in self._split.split(text):
            if part in self._special:
                words.append(self._special[part])
            elif part:
                words += [word for word, _ in self._cut(self._normalize(part))]
        return words


class RecentIds:
    """Token ids of words, as bytes, for those met lately.

    ``encode`` takes a list of words and yields the ids of each. When ``limit`` words are held, those
    not asked for since the last time are forgotten, which bounds memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], limit: int = 100_000):
        self._encode, self._limit = encode, limit
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def __call__(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of ``words``, which are distinct."""
        if len(self._new) > self._limit:
            self._new, self._old = {}, self._new
        found = {word: self._new.get(word) or self._old.get(word) for word in words}
        missing = [word for word, ids in found.items() if ids is None]
        found.update(zip(missing, (array("I", ids).tobytes() for ids in self._encode(missing))))
        self._new.update(found)
        return found


def by_words(definition: str, encode: Callable[[list[str]], Iterable[Sequence[int]]]) -> Callable[[pa.Array], pa.LargeListArray]:
    """An encoder of strings without white space that asks ``encode`` for the ids of words not met lately."""
    cut, recent = WordCutter(definition), RecentIds(encode)

    def run(strings: pa.Array) -> pa.LargeListArray:
        cuts = [cut(string) for string in strings.to_pylist()]
        words = {word for words in cuts for word in words}
        ids = recent(word for word in words if isinstance(word, str))
        ids.update((word, array("I", [word]).tobytes()) for word in words if isinstance(word, int))
        found = [b"".join([ids[word] for word in words]) for words in cuts]
        return id_lists(np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4)

    return run
