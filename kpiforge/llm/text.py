"""Words, lines and word hashes shared by the corpus operators.

A word is a run of characters other than space and the ASCII controls 9 to 13,
so every operator counts the same words on every platform.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import Column, functions as F

BLANKS = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_array(text: Column) -> Column:
    """The words of a text as an array; empty for NULL and blank texts."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(words)


def count_words(text: Column) -> Column:
    """Number of words of a text (0 for NULL)."""
    return F.size(word_array(text)).cast("long")


class WordHashes(dict):
    """64-bit hash per word, remembered for words seen before.

    The memory is emptied after ``limit`` distinct words; hashes do not depend on it.
    """

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))
