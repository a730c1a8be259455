"""Byte-level BPE encoding in linear time, and decoding.

The usual encoder merges the best-ranked pair of a piece again and again, which
is quadratic in the piece. This one walks the piece once. An Aho-Corasick
automaton over the vocabulary (bytes mapped to Latin-1 characters, as the
automaton takes text) gives the longest token at a position, and the walk steps
back to a shorter one where a token doesn't go with its left neighbour. A row of
tokens is what the merges give exactly if each adjacent pair is one that the
merges leave apart, so the result is the merges' own.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.llm.pieces import TextEncoder
from shopstream.llm.tables import kept_by_worker, release_memory

#: Adjacent token pairs whose compatibility a worker remembers.
PAIRS = 300_000


def read_ranks(content: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids, from a rank file's text."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}


class LinearBpe:
    """Encodes split pieces by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.codes = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.halves = lru_cache(maxsize=None)(self._halves)
        self.shorter = lru_cache(maxsize=None)(self._shorter)
        self.apart = lru_cache(maxsize=PAIRS)(self._apart)

    def _halves(self, token: bytes) -> list[bytes]:
        """The parts that the merges before the token's own leave of its bytes: two, if merges reach it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= self.ranks[token]:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _shorter(self, token: bytes) -> bytes:
        """The longest token that the given one starts with, itself excepted."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), b"")

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Whether the merges leave the two tokens as they are when their bytes meet.

        Goes back through the merges that made them, latest first, and looks at
        each pair that met at the border: it must not merge before its parts do. With
        nothing on the left, tells whether the merges ever make the right one.
        """
        if not left or len(self.halves(right)) > 2:
            return len(self.halves(right)) <= 2
        left_until = right_until = len(self.ranks)
        while True:
            joint = self.ranks.get(left + right, len(self.ranks))
            if joint < left_until and joint <= right_until and joint < len(self.ranks):
                return False  # of equal merges the left one comes first
            ages = [self.ranks[x] if len(x) > 1 else -1 for x in (left, right)]
            if max(ages) < 0:
                return True
            if ages[0] > ages[1]:
                left_until, left = ages[0], self.halves(left)[-1]
            else:
                right_until, right = ages[1], self.halves(right)[0]

    def encode(self, piece: bytes) -> bytes:
        """The ids of one split piece as little-endian unsigned 32-bit integers."""
        if piece in self.codes:
            return self.codes[piece]
        text, longest, apart = piece.decode("latin-1"), self.automaton.iter_long, self.apart
        path, at, dead = [], 0, set()
        # The longest tokens in a row are right up to the first two that don't go together.
        for _, token in longest(text):
            if not apart(path[-1] if path else b"", token):
                break
            path.append(token)
            at += len(token)
        else:
            return b"".join(map(self.codes.__getitem__, path))
        while True:
            while token and (at + len(token) in dead or not apart(path[-1] if path else b"", token)):
                token = self.shorter(token)
            if token:
                path.append(token)
                at += len(token)
                if at == len(piece):
                    return b"".join(map(self.codes.__getitem__, path))
                token = next(longest(text, at))[1]
            else:  # one row of tokens at most leads to a position, so it needs no second visit
                dead.add(at)
                token = path.pop()
                at -= len(token)
                token = self.shorter(token)


@kept_by_worker
def _encoder(content: str) -> TextEncoder:
    bpe = LinearBpe(read_ranks(content))
    return TextEncoder(lambda piece: bpe.encode(piece.encode()))


@kept_by_worker
def _tokens(content: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(content).items()}


def _content(rank_file: str) -> str:
    with open(rank_file) as file:
        return file.read()


def _ids(texts: pa.Array, content: str) -> pa.Array:
    encoder = _encoder(content)
    coded = [encoder.encode(text.as_py() or "") for text in texts]
    offsets = np.cumsum([0, *map(len, coded)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))


def _joined(arrays: pa.Array, content: str) -> pa.Array:
    token = _tokens(content).__getitem__
    return pa.array([None if not ids.is_valid else b"".join(map(token, ids.values.to_numpy().tolist())) for ids in arrays], pa.binary())


def encode(text: Column, rank_file: str) -> Column:
    """The ids of each whole text as array<int>; a null text counts as empty.

    ``rank_file``, read on the driver, lists base64 tokens and their ranks. No special
    tokens are known: where a text holds their names, they are ordinary text.
    """
    content = _content(rank_file)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        release_memory(_encoder)
        return _ids(texts, content)

    return ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that each array of ids stands for; null stays null."""
    content = _content(rank_file)

    @F.arrow_udf("binary")
    def joined(arrays: pa.Array) -> pa.Array:
        release_memory(_tokens)
        return _joined(arrays, content)

    return joined(ids)


def encode_and_decode(text: Column, rank_file: str) -> Column:
    """A struct of ``ids``, as ``encode`` gives them, and ``decoded``, the bytes that these stand for.

    For checks of a vocabulary: each text goes to Python once, where ``decode`` over ``encode`` takes two ways.
    """
    content = _content(rank_file)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def coded(texts: pa.Array) -> pa.Array:
        release_memory(_encoder, _tokens)
        ids = _ids(texts, content)
        return pa.StructArray.from_arrays([ids, _joined(ids, content)], ["ids", "decoded"])

    return coded(text)
