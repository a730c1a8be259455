"""Byte-level BPE over whole texts, one split piece at a time.

A byte-level BPE tokenizer first splits a text by a fixed pattern and merges
only inside the pieces, so equal pieces always give equal ids. Natural text
repeats its pieces, which makes a table of pieces seen before the fastest
encoder; only pieces that are new to a worker reach the real one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import regex

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries that one worker's table holds before it starts afresh; at some 200
#: bytes each, the bound on its memory.
TABLE_ENTRIES = 250_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceTable(dict):
    """Ids of split pieces, each as little-endian unsigned 32-bit integers."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) >= TABLE_ENTRIES:
            self.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids


class _WhiteRun(Exception):
    """A space stands after other white space."""


class TextEncoder:
    """Encodes whole texts with ``encode_piece``, which sees single split pieces.

    No piece runs across a space that follows a visible character, so a text whose
    spaces all do is cut at them first: a word of letters is then a piece with its
    space, and only other words need the pattern. Other texts are split as a whole.
    """

    def __init__(self, encode_piece: Callable[[str], bytes]):
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._pieces = PieceTable(encode_piece)
        self._words = PieceTable(self._word)

    def _word(self, word: str) -> bytes:
        if word[-1].isspace():
            raise _WhiteRun
        if word[:-1].isalpha() and word[-1] in ".,":
            return self._words[word[:-1]] + self._pieces[word[-1]]
        return self._pieces.encode(" " + word) if word.isalpha() else self._all(" " + word)

    def _all(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def encode(self, text: str) -> bytes:
        """The ids of the text as little-endian unsigned 32-bit integers."""
        if "  " in text:
            return self._all(text)
        first, *words = text.split(" ")
        if not words:
            return self._all(first)
        last = words.pop()  # no space follows it
        try:
            if first[-1:].isspace():
                raise _WhiteRun
            return b"".join([self._all(first), *map(self._words.__getitem__, words), self._all(" " + last)])
        except _WhiteRun:
            return self._all(text)
