"""Byte-level BPE ids of texts, as bytes, from a public vocabulary file."""

from __future__ import annotations

import base64
import os

import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Irregular(LookupError):
    """A text whose white space does not allow word-by-word encoding."""


class TokenIds(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; words seen before are looked up.

    The split pattern always starts a new piece at a space before a visible character
    and at a line break after one.  Texts in which every space and line break is of
    that kind are encoded word by word with a memory of ``limit`` words, all others
    as a whole; the ids are the same.  The vocabulary's one special token, where a text
    spells it out, gets its own id.
    """

    def __init__(self, folder: str | None = None, limit: int = 400_000):
        super().__init__()
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.limit = limit

    def _whole(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self.encoding.encode(text, allowed_special="all"))

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace() or (word[0].isspace() and word[0] != "\n"):
            raise Irregular(word)
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self._whole(word if word[0] == "\n" else " " + word)
        return value

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if END_OF_TEXT in text:
            return self._whole(text)
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            if first and first[-1].isspace():
                raise Irregular(first)
            return self._whole(first) + b"".join(map(self.__getitem__, words))
        except Irregular:
            return self._whole(text)
