"""Removes long byte strings that occur more than once in a corpus.

Stretches of text that may share a string are joined per shard into a
run-compressed Burrows-Wheeler transform. Repetitive text makes few, long runs, and
within a run a suffix and its neighbour are preceded by the same byte: one step back
in the text makes their match one byte longer. So match lengths need storing only
where a run starts or ends. Each stretch is streamed from its end; its matching
statistics follow from the run it is in and the samples at the runs' ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.repeats import Repeats, covered, repeated_spans
from shopstream.llm.suffixes import SuffixOrder
from shopstream.llm.tables import unpacked

#: Bytes in a string that counts as repeated.
MATCH_BYTES = 400


class RunLengthIndex:
    """A run-compressed transform of some texts, with match lengths sampled at the runs' ends."""

    def __init__(self, texts: list[np.ndarray]):
        suffixes = SuffixOrder(texts, max(map(len, texts)) + 1)
        self.ends = suffixes.ends
        before = suffixes.before()
        self.starts = np.flatnonzero(np.diff(before, prepend=-1))
        self.lasts = np.append(self.starts[1:], len(before)) - 1
        # Where the suffix one byte longer lies, for the first row of each run.
        by_unit = np.argsort(before[self.starts], kind="stable")
        sizes = (self.lasts - self.starts + 1)[by_unit]
        self.steps = np.empty(len(self.starts), np.int64)
        self.steps[by_unit] = np.cumsum(sizes) - sizes
        first, last = self.steps, self.steps + self.lasts - self.starts
        self.above = np.where(first > 0, suffixes.shared(first, np.maximum(first - 1, 0)), 0)
        self.below = np.where(last < len(before) - 1, suffixes.shared(last, np.minimum(last + 1, len(before) - 1)), 0)

    def matches(self) -> list[np.ndarray]:
        """For each place of each text, how far it matches another place."""
        sizes = np.diff(self.ends, prepend=-1) - 1
        streams = np.argsort(-sizes)
        row = np.arange(len(sizes))  # the closing units come first, in order
        above, below = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        table = np.empty((int(sizes.max(initial=0)), len(sizes)), np.int32)
        row = row[streams]
        for step in range(1, len(table) + 1):
            n = np.count_nonzero(sizes[streams] >= step)
            streams, row, above, below = streams[:n], row[:n], above[:n], below[:n]
            run = np.searchsorted(self.starts, row, "right") - 1
            above = np.where(row == self.starts[run], self.above[run], above + 1)
            below = np.where(row == self.lasts[run], self.below[run], below + 1)
            row = self.steps[run] + row - self.starts[run]
            table[step - 1, streams] = np.maximum(above, below)
        return [table[:size, text][::-1] for text, size in enumerate(sizes)]


def repeated_strings(texts: list[np.ndarray], owners: np.ndarray) -> list[np.ndarray]:
    """For each text, which of its strings of MATCH_BYTES occur elsewhere in the texts."""
    return [lengths[: len(lengths) - MATCH_BYTES + 1] >= MATCH_BYTES for lengths in RunLengthIndex(texts).matches()]


def byte_units(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)


STRINGS = Repeats(bytes, bytes, byte_units, MATCH_BYTES, 64, repeated_strings, earlier_only=False, shard=2_000_000)


@F.pandas_udf(T.StructType([T.StructField("kept", T.BinaryType()), *(T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans"))]))
def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, cut in zip(texts, spans):
        data = (text or "").encode()
        gone = covered(cut, len(data))
        runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if runs else data
        rows.append((kept, len(data), int(gone.sum()), int(runs)))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``kept``, the bytes of the text outside every repeated string.

    A string of 400 bytes of UTF-8 is repeated if it starts anywhere else too, in the
    same text or another one; all copies go. ``kept`` is binary, as a cut may split a
    character. ``n_bytes``, ``n_removed`` and ``n_spans`` (separate cuts) describe it.
    A null text counts as empty. Columns of these names are replaced; no row is dropped.
    """
    found = repeated_spans(docs, STRINGS, text, doc_id)
    found = found.select("doc", _without(F.col("doc").getField(text), "spans").alias("cut"))
    return unpacked(found, **{name: F.col("cut").getField(name) for name in ("kept", "n_bytes", "n_removed", "n_spans")})
