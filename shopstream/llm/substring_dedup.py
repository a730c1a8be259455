"""Removes long word passages that an earlier document already has.

Stretches of text that may share a passage are put into a compressed FM-index per
shard: their Burrows-Wheeler transform in a wavelet tree. Each stretch is then
streamed through it from its end. Backward search keeps the interval of suffixes
that start with the words read last, one less than a passage; the next word makes
it a passage, whose interval shows the smallest document that has it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.repeats import Repeats, covered, repeated_spans
from shopstream.llm.suffixes import SuffixOrder
from shopstream.llm.tables import release_memory, unpacked

#: Words in a passage.
PASSAGE_WORDS = 50


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = WordHashes()


def word_units(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


class WaveletTree:
    """Counts of any symbol before any place of a sequence, one packed bit row per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.rows = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.rows.append((bit, words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.starts = self._walk(np.arange(1 << len(self.rows)), 0) if len(self.rows) <= 22 else None

    def _walk(self, symbols: np.ndarray, places: np.ndarray | int) -> np.ndarray:
        places = np.broadcast_to(places, symbols.shape)
        for bit, words, before, zeros in self.rows:
            word = places >> 6
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)))
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        starts = self._walk(symbols, 0) if self.starts is None else self.starts[symbols]
        return self._walk(symbols, places) - starts


class FmIndex:
    """The passages of ``length`` units in some texts, with the smallest owner of each."""

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray, length: int):
        suffixes = SuffixOrder(texts, length)
        self.units, self.ends, self.length = suffixes.units, suffixes.ends, length
        self.tree = WaveletTree(suffixes.before())
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(self.units))))
        # Blocks of suffixes that agree in all but the last unit of a passage.
        self.block = suffixes.blocks(length - 1)
        self.edges = np.append(np.flatnonzero(np.diff(self.block, prepend=-1)), len(self.units))
        passages = suffixes.blocks(length)
        owner = owners[np.searchsorted(self.ends, suffixes.order)]
        self.owner = np.minimum.reduceat(owner, np.flatnonzero(np.diff(passages, prepend=-1)))[passages]

    def first_owners(self) -> list[np.ndarray]:
        """For each text and each passage in it, the smallest owner that has the passage."""
        sizes = np.diff(self.ends, prepend=-1) - 1
        streams = np.argsort(-sizes)
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.units))
        found = [np.empty(max(0, size - self.length + 1), np.int64) for size in sizes]
        table = np.empty((int(sizes.max(initial=0)), len(sizes)), np.int64)
        for step in range(1, len(table) + 1):
            streams = streams[: np.count_nonzero(sizes[streams] >= step)]
            unit = self.units[self.ends[streams] - step]
            low[streams] = self.smaller[unit] + self.tree.count(unit, low[streams])
            if step < self.length:
                high[streams] = self.smaller[unit] + self.tree.count(unit, high[streams])
            if step >= self.length:
                table[step - 1, streams] = self.owner[low[streams]]
            if step >= self.length - 1:
                block = self.block[low[streams]]
                low[streams], high[streams] = self.edges[block], self.edges[block + 1]
        for text, owners in enumerate(found):
            owners[:] = table[self.length - 1 : sizes[text], text][::-1]
        return found


def earlier_passages(texts: list[np.ndarray], owners: np.ndarray) -> list[np.ndarray]:
    """For each text, which of its passages a text of smaller owner has as well."""
    _, words = np.unique(np.concatenate(texts), return_inverse=True)
    index = FmIndex(np.split(words, np.cumsum(list(map(len, texts)))[:-1]), owners, PASSAGE_WORDS)
    return [first < owner for first, owner in zip(index.first_owners(), owners)]


PASSAGES = Repeats(bytes.split, b" ".join, word_units, PASSAGE_WORDS, 8, earlier_passages, earlier_only=True, shard=1 << 20)


def word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and ends."""
    data = np.frombuffer(text, np.uint8)
    white = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    edges = np.flatnonzero(np.diff(white, prepend=True, append=True))
    return edges[::2], edges[1::2]


def cut_words(text: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without the words marked in ``gone``; nothing if that is all of them.

    Of the white space on both sides of a cut, the side with more line breaks stays; at
    the text's start or end, it is the outer side.
    """
    if gone.all():
        return b""
    kept, at = [], 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    for first, after in zip(edges[::2], edges[1::2]):
        end, start = int(ends[first - 1]) if first else 0, int(starts[after]) if after < len(gone) else len(text)
        before, behind = text[end : starts[first]], text[ends[after - 1] : start]
        if first and after < len(gone):
            gap = max(before, behind, key=lambda white: white.count(b"\n"))
        else:
            gap = behind if first else before
        kept += [text[at:end], gap]
        at = start
    return b"".join([*kept, text[at:]])


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    release_memory()
    kept, n_words, n_removed = [], [], []
    for text, cut in zip(texts, spans):
        whole = (text.as_py() or "").encode()
        starts, ends = word_edges(whole)
        gone = covered(cut.as_py(), len(starts))
        kept.append(cut_words(whole, starts, ends, gone) if gone.any() else whole)
        n_words.append(len(starts))
        n_removed.append(int(gone.sum()))
    columns = [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the words of passages that a document of smaller id has.

    A passage is 50 consecutive words, parted by ASCII white space. All passages are
    judged on the input, so a passage stays in the smallest document that has it.
    What is kept keeps its line breaks and other white space, and a text without
    such a passage stays as it is; one with no word left becomes empty. ``n_words``
    and ``n_removed`` count the words before and the words cut. A null text counts as
    empty, a null id as the largest; rows of equal id don't clean each other.
    Columns named ``n_words`` or ``n_removed`` are replaced. No row is dropped.
    """
    found = repeated_spans(docs, PASSAGES, text, doc_id)
    found = found.select("doc", _without(F.col("doc").getField(text), "spans").alias("kept"))
    return unpacked(found, **{text: F.col("kept.text"), "n_words": F.col("kept.n_words"), "n_removed": F.col("kept.n_removed")})
