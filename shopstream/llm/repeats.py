"""Finds long passages that recur in a corpus, without comparing all texts.

A window is ``length`` consecutive units (words or bytes) of a text. Its anchor is
the gram of smallest hash in it, the leftmost of equal ones; so equal windows have
equal anchors at equal places. Consecutive windows on one anchor form a stretch.
Only stretches that share their anchor can share a window. Equal stretches are
folded into one, however many texts hold them. Those that differ from another on
their anchor go by anchor to shards of bounded size, where an index finds the
windows they share. An anchor with more stretches than one index holds is split
into parts, and each two parts meet in a group of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import numbered, release_memory, settled

#: Units of text whose anchors are sought at once; bounds the memory for a long text.
BLOCK = 1 << 20
#: Rows that a task gathers before it hands them on.
ROWS = 1 << 14
_STRETCH = pa.schema([*((name, pa.int64()) for name in ("anchor", "content", "row", "owner")), ("start", pa.int32()), ("windows", pa.int32())])
_PLACE = np.uint64((1 << 22) - 1)


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat, and how a shard finds it.

    split, join: take the UTF-8 bytes of a text apart into units, and a run of them together again.
    units: numbers for the units, as an array of unsigned integers.
    length: units in a window. gram: units in an anchor, a power of two.
    find: takes stretches (arrays of units) and their owners, and gives for each
    stretch the window starts that are repeats, as a boolean array.
    earlier_only: a window is a repeat only where a text of smaller owner has it;
    else wherever it occurs twice.
    shard: units that one index holds at most.
    """

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    units: Callable[[Sequence], np.ndarray]
    length: int
    gram: int
    find: Callable[[list[np.ndarray], np.ndarray], list[np.ndarray]]
    earlier_only: bool
    shard: int


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """A hash of each run of ``gram`` units, a power of two."""
    mixed = (units.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    size = 1
    while size < gram:
        mixed = mixed[:-size] * np.uint64(0xD6E8FEB86659FD93) + mixed[size:]
        mixed ^= mixed >> np.uint64(32)
        size *= 2
    return mixed


def stretches(units: np.ndarray, length: int, gram: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, first window, windows) of each stretch of a text."""
    for at in range(0, len(units) - length + 1, BLOCK):
        hashes = gram_hashes(units[at : at + BLOCK + length - 1], gram)
        placed = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        width, size = length - gram + 1, 1
        windows = len(placed) - width + 1
        while size * 2 <= width:
            placed = np.minimum(placed[:-size], placed[size:])
            size *= 2
        least = np.minimum(placed[:windows], placed[width - size : width - size + windows])
        firsts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        anchors = hashes[(least[firsts] & _PLACE).astype(np.int64)].view(np.int64)
        yield from zip(anchors.tolist(), (firsts + at).tolist(), np.diff(firsts, append=windows).tolist())


def _described(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found) if found else [()] * len(_STRETCH)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, _STRETCH)], schema=_STRETCH)


def _describe(repeats: Repeats, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        release_memory()
        found = []
        for row, owner, text in zip(batch["row"].to_pylist(), batch["owner"].to_pylist(), batch["text"]):
            if len(found) >= ROWS:
                yield _described(found)
                found = []
            units = repeats.units(repeats.split(text.as_py().encode()))
            if len(units) < repeats.length:
                continue
            data, size = units.tobytes(), units.itemsize
            for anchor, start, windows in stretches(units, repeats.length, repeats.gram):
                content = xxhash.xxh64_intdigest(data[start * size : (start + windows + repeats.length - 1) * size])
                found.append((anchor, content - (1 << 63), row, owner, start, windows))
        yield _described(found)


def _cut_out(repeats: Repeats, text: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["anchor", "pair", "content", "owner", "size", "piece"]
    for batch in batches:
        release_memory()
        found = []
        for doc, wanted in zip(batch["doc"], batch["wanted"]):
            if len(found) >= ROWS:
                yield pd.DataFrame(found, columns=columns)
                found = []
            units = repeats.split(doc[text].encode())
            for x in wanted:
                size = x["windows"] + repeats.length - 1
                piece = repeats.join(units[x["start"] : x["start"] + size])
                own, parts = x["content"] % x["parts"], x["parts"]
                for other in range(parts):
                    if other != own or parts == 1:
                        found.append((x["anchor"], min(own, other) * parts + max(own, other), x["content"], x["owner"], size, piece))
        yield pd.DataFrame(found, columns=columns)


def _shards(repeats: Repeats, batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
    """Stretches in runs that fit an index, each with all of its groups."""
    shard, size, group, group_size, last = [], 0, [], 0, None
    for batch in batches:
        for item in batch.itertuples(index=False):
            if (item.anchor, item.pair) != last:
                if size + group_size > repeats.shard:
                    yield shard
                    shard, size = [], 0
                shard, size = shard + group, size + group_size
                group, group_size, last = [], 0, (item.anchor, item.pair)
            group.append(item)
            group_size += item.size
    if size + group_size > repeats.shard:
        yield shard
        shard = []
    yield shard + group


def _search(repeats: Repeats, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for shard in _shards(repeats, batches):
        shard = list({(x.anchor, x.content): x for x in shard}.values())  # parts of one anchor meet others more than once
        found = []
        if len(shard) > 1:
            marks = repeats.find([repeats.units(repeats.split(x.piece)) for x in shard], np.array([x.owner for x in shard]))
            for x, marked in zip(shard, marks):
                edges = np.flatnonzero(np.diff(np.concatenate(([0], marked, [0])))).tolist()
                found += [(x.anchor, x.content, a, b) for a, b in zip(edges[::2], edges[1::2])]
            release_memory()
        yield pd.DataFrame(found, columns=["anchor", "content", "from", "to"])


def repeated_spans(docs: DataFrame, repeats: Repeats, text: str = "text", owner: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` as (row, doc) with ``spans``, the parts that repeated windows cover.

    ``spans`` is an array of (start, end) in units, in no order and perhaps
    overlapping, or null. A null text has none. A null owner counts as the largest.
    """
    rows = numbered(docs)
    owned = F.coalesce(F.col("doc").getField(owner).cast("long"), F.lit((1 << 63) - 1)).alias("owner")
    found = (
        rows.select("row", owned, F.col("doc").getField(text).alias("text"))
        .filter("text is not null")
        .mapInArrow(lambda batches: _describe(repeats, batches), "anchor long, content long, row long, owner long, start int, windows int")
    )
    # Most anchors occur once and go here. Counts are joined back, not taken in a window: one anchor may have most rows.
    found = settled(found)
    repeated = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    found = settled(found.join(repeated, "anchor", "left_semi"))
    folded = found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("owner", "row", "start", "windows")).alias("first")
    )
    units = F.sum(F.col("first.windows") + repeats.length)
    parts = F.when(units <= repeats.shard, 1).otherwise(F.ceil(units * 2.5 / repeats.shard)).cast("int")
    differing = folded.groupBy("anchor").agg(F.count("*").alias("n"), parts.alias("parts")).filter("n > 1").drop("n")
    wanted = (
        folded.join(differing, "anchor")
        .groupBy(F.col("first.row").alias("row"))
        .agg(F.collect_list(F.struct("anchor", "content", "first.owner", "first.start", "first.windows", "parts")).alias("wanted"))
    )
    # Takes all of doc, as the last join does, so that both can read one exchange of the texts.
    pieces = rows.join(wanted, "row").select("doc", "wanted").mapInPandas(
        lambda batches: _cut_out(repeats, text, batches), "anchor long, pair long, content long, owner long, size int, piece binary"
    )
    shared = (
        pieces.repartition("anchor", "pair")
        .sortWithinPartitions("anchor", "pair")
        .mapInPandas(lambda batches: _search(repeats, batches), "anchor long, content long, from int, to int")
        .groupBy("anchor", "content")
        .agg(F.collect_set(F.struct("from", "to")).alias("parts"))
    )
    whole = F.col("owner") > F.col("first.owner") if repeats.earlier_only else F.col("copies") > 1
    every = F.array(F.struct(F.lit(0).alias("from"), F.col("windows").alias("to")))
    spans = (
        found.join(folded.select("anchor", "content", "copies", "first"), ["anchor", "content"])
        .join(shared, ["anchor", "content"], "left")
        .select("row", "start", F.inline(F.when(whole, every).otherwise(F.col("parts"))))
        .groupBy("row")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to") + repeats.length - 1).alias("end"))).alias("spans"))
    )
    return rows.join(spans, "row", "left")


def covered(spans: list | None, size: int) -> np.ndarray:
    """A boolean for each unit of a text: whether a span covers it."""
    steps = np.zeros(size + 1, np.int32)
    for span in () if spans is None else spans:
        steps[span["start"]] += 1
        steps[span["end"]] -= 1
    return np.cumsum(steps[:-1]) > 0
