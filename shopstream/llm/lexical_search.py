"""Ranks documents for text queries by their words, exactly, with Block-Max MaxScore.

Documents go into shards of bounded size. A shard's index has one list of postings for
each term, in compressed blocks, and the best (occurrences, document length) pairs of each
block. They bound what a block can add to a score, whatever the corpus statistics are.

A query takes a shard's lists from the greatest bound down. Lists are essential until all
that are left could not lift a new document into the results. From there on, only documents
found so far matter, and the block maxima tell which of them need a block of the other lists
at all; the rest of the blocks stay compressed. The best documents of earlier shards
set the bar for the next, and the shards' results are merged at the end.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import numbered, release_memory, stored, unpacked

#: Bytes of text in a shard, postings in a block, and queries (as a power of two) that search a shard together.
SHARD_BYTES, BLOCK, QUERY_BITS = 1 << 24, 512, 9
#: What a term is made of: ASCII letters and digits, and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same for UTF-8 bytes: all others become spaces, and A-Z lower case.
_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_HEAD = np.dtype([("last", "<u4"), ("count", "<u2"), ("gap", "u1"), ("times", "u1"), ("pairs", "<u2")])
_PAIR = np.dtype([("times", "<u4"), ("words", "<u4")])
INDEX = "shard long, term string, documents long, words long, heads binary, pairs binary, postings binary"
#: Stands for a document without an id, behind all others.
_NO_ID = (1 << 63) - 1


def terms_of(text: Column) -> Column:
    """The terms of a text, in order, with only A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(TERM), F.lit(0))


def _parts(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Binary values of the given sizes, one after the other in ``data``."""
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


class Shard:
    """Gathers documents and turns them into the rows of an index."""

    def __init__(self, block: int):
        self.block = block
        self.ids, self.words, self.distinct = array("q"), array("q"), array("q")
        self.terms, self.times, self.size = array("q"), array("q"), 0
        self.vocabulary = defaultdict()
        self.vocabulary.default_factory = self.vocabulary.__len__

    def add(self, doc_id: int | None, text: bytes) -> None:
        counts = Counter(text.translate(_BYTES).split())
        self.ids.append(_NO_ID if doc_id is None else doc_id)
        self.words.append(counts.total())
        self.distinct.append(len(counts))
        self.terms.extend(map(self.vocabulary.__getitem__, counts))
        self.times.extend(counts.values())
        self.size += len(text)

    def rows(self, number: int) -> pa.RecordBatch:
        """A row for each term, and one of the empty term for the documents themselves: their ids and lengths."""
        terms, times, words = (np.frombuffer(x, np.int64) for x in (self.terms, self.times, self.words))
        order = np.argsort(terms, kind="stable")
        term, times, doc = terms[order], times[order], np.repeat(np.arange(len(words)), self.distinct)[order]
        lists = np.flatnonzero(np.diff(term, prepend=-1))
        place = np.arange(len(term)) - np.repeat(lists, np.diff(lists, append=len(term)))
        starts = np.flatnonzero(place % self.block == 0)
        heads = np.zeros(len(starts), _HEAD)
        counts = heads["count"] = np.diff(starts, append=len(term))
        block = np.repeat(np.arange(len(starts)), counts)
        heads["last"] = doc[starts + counts - 1]
        gaps = np.diff(doc, prepend=0)
        gaps[starts] = doc[starts]

        widths = {}
        for name, values in (("gap", gaps), ("times", times)):
            most = np.maximum.reduceat(values, starts) if len(starts) else values
            heads[name] = widths[name] = np.where(most < 1 << 8, 1, np.where(most < 1 << 16, 2, 4))
        sizes = counts * (widths["gap"] + widths["times"])
        data, at = np.zeros(int(sizes.sum()), np.uint8), np.cumsum(sizes) - sizes
        for name, values, first in (("gap", gaps, at), ("times", times, at + counts * widths["gap"])):
            width = widths[name][block]
            to = first[block] + (np.arange(len(block)) - starts[block]) * width
            for byte in range(4):
                wide = width > byte
                data[to[wide] + byte] = values[wide] >> 8 * byte & 255

        # Pairs that no other of the block beats in both respects: by falling occurrences, each needs a shorter document.
        ranked = np.lexsort((words[doc], -times, block))
        falling = words[doc[ranked]] - (block[ranked] << 40)
        best = ranked[np.append(True, falling[1:] < np.minimum.accumulate(falling)[:-1])[: len(ranked)]]
        pairs = np.zeros(len(best), _PAIR)
        pairs["times"], pairs["words"] = times[best], words[doc[best]]
        heads["pairs"] = np.bincount(block[best], minlength=len(heads))

        def of_lists(values: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, at) if len(at) else values[:0]

        first_blocks = np.searchsorted(starts, lists)
        documents = np.append(np.count_nonzero(words), np.diff(lists, append=len(term)))
        columns = {"heads": (heads, np.full(len(heads), _HEAD.itemsize)), "pairs": (pairs, heads["pairs"] * np.int64(_PAIR.itemsize)), "postings": (data, sizes)}
        own = {"heads": np.frombuffer(self.ids, np.int64), "pairs": words[:0], "postings": words}
        binary = [
            _parts(np.concatenate((own[name].view(np.uint8), values.view(np.uint8))), np.append(own[name].nbytes, of_lists(each, first_blocks)))
            for name, (values, each) in columns.items()
        ]
        names = pa.array([b"", *self.vocabulary], pa.string())
        total = np.append(words.sum(), of_lists(times, lists))
        return pa.record_batch([pa.array(np.full(len(names), number)), names, pa.array(documents), pa.array(total), *binary], [x.split()[0] for x in INDEX.split(", ")])


def _index(batches: Iterator[pa.RecordBatch], shard_bytes: int, block: int) -> Iterator[pa.RecordBatch]:
    number, shard = TaskContext.get().partitionId() << 32, Shard(block)
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            shard.add(doc_id, text.as_buffer().to_pybytes() if text.is_valid else b"")
            if shard.size >= shard_bytes:
                yield shard.rows(number)
                number, shard = number + 1, Shard(block)
                release_memory()
    if shard.ids:
        yield shard.rows(number)
    release_memory()


def index_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shard_bytes: int = SHARD_BYTES, block: int = BLOCK) -> DataFrame:
    """An index of all documents, stored in the shared checkpoint folder.

    Each row is a term of a shard. A null text has no term. Ids are read as whole numbers.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return stored(source.mapInArrow(lambda batches: _index(batches, shard_bytes, block), INDEX), "lexical-index")


class Postings:
    """A term's list in one shard: what its blocks can add to a score, and their contents on demand."""

    def __init__(self, row, length_part: np.ndarray, length_of):
        self.heads, pairs = np.frombuffer(row.heads, _HEAD), np.frombuffer(row.pairs, _PAIR)
        self.data, self.weight, self.length_part, self.blocks = row.postings, row.weight, length_part, {}
        sizes = self.heads["count"] * (self.heads["gap"].astype(np.int64) + self.heads["times"])
        self.at = np.cumsum(sizes) - sizes
        scores = self.scores(pairs["times"], length_of(pairs["words"]))
        firsts = np.cumsum(self.heads["pairs"], dtype=np.int64) - self.heads["pairs"]
        self.bounds = np.append(np.maximum.reduceat(scores, firsts), 0)  # the 0 is for documents behind the last block
        self.most = int(self.bounds.max())

    def scores(self, times: np.ndarray, length_part: np.ndarray) -> np.ndarray:
        times = times.astype(np.int64)
        return 1_000_000_000 * times // (1000 * times + 20 * length_part) * self.weight

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what the term adds to their scores."""
        if number not in self.blocks:
            _, count, gap, times, _ = self.heads[number].tolist()
            at = int(self.at[number])
            docs = np.cumsum(np.frombuffer(self.data, f"<u{gap}", count, at), dtype=np.int64)
            self.blocks[number] = docs, self.scores(np.frombuffer(self.data, f"<u{times}", count, at + count * gap), self.length_part[docs])
        return self.blocks[number]


def best_in_shard(lists: list[Postings], documents: int, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """All documents of a shard that may be among a query's ``k`` best, and their exact scores.

    Those below ``bar`` aren't wanted. With documents of equal score, more than ``k`` may come back.
    """
    lists = sorted(lists, key=lambda postings: -postings.most)
    left = np.append(np.cumsum([postings.most for postings in reversed(lists)], dtype=np.int64)[::-1], 0).tolist()
    scores = np.zeros(documents, np.int64)

    def raised(found: np.ndarray) -> int:
        return max(bar, int(np.partition(found, -k)[-k])) if len(found) >= k else bar

    essential = 0
    while essential < len(lists) and left[essential] >= bar:
        for number in range(len(lists[essential].heads)):
            docs, added = lists[essential].block(number)
            scores[docs] += added
        essential, bar = essential + 1, raised(scores)
    found = np.flatnonzero(scores + left[essential] >= bar)
    for at in range(essential, len(lists)):
        block = np.searchsorted(lists[at].heads["last"], found)
        hopeful = scores[found] + lists[at].bounds[block] + left[at + 1] >= bar
        found = found[hopeful]
        for number in set(block[hopeful].tolist()) - {len(lists[at].heads)}:
            docs, added = lists[at].block(number)
            scores[docs] += added
        bar = raised(scores[found])
    found = found[scores[found] >= bar]
    return found, scores[found]


def _search(batches: Iterator[pd.DataFrame], k: int, documents: int, words: int) -> Iterator[pd.DataFrame]:
    def length_of(n: np.ndarray) -> np.ndarray:
        exact = n.astype(object if 50 * documents * int(n.max(initial=0)) >= 1 << 63 else np.int64)
        return (50 + 50 * exact * documents // words).astype(np.int64)

    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, of_queries in groupby(rows, attrgetter("queries_block")):
        best = defaultdict(lambda: (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        for _, of_shard in groupby(of_queries, attrgetter("shard")):
            own = next(of_shard)  # the empty term comes first
            ids, length_part = np.frombuffer(own.heads, np.int64), length_of(np.frombuffer(own.postings, np.int64))
            lists = defaultdict(list)
            for row in of_shard:
                postings = Postings(row, length_part, length_of)
                for query in row.queries:
                    lists[query].append(postings)
            for query, own_lists in lists.items():
                scores, docs = best[query]
                found, added = best_in_shard(own_lists, len(ids), k, int(scores[-1]) if len(scores) == k else 1)
                scores, docs = np.append(scores, added), np.append(docs, ids[found])
                order = np.lexsort((docs, -scores))[:k]
                best[query] = scores[order], docs[order]
            release_memory()
        for query, (scores, docs) in best.items():
            yield pd.DataFrame({"query": query, "doc_id": docs, "score": scores})


def search(index: DataFrame, queries: DataFrame, k: int = 50, text: str = "text") -> DataFrame:
    """The ``k`` best documents of an index for each row of ``queries``, with ``rank``, ``doc_id`` and ``score``.

    With N documents that hold a term, L terms in all of them, n in one, and df documents
    with a term, a term that occurs tf times in a document adds ``floor(1000 ln((2N + 2) / (2df + 1)))``
    times ``10^9 tf div (1000 tf + 20 m)`` to its score, where m is ``50 + 50 n N div L``. Each term of
    a query counts once. Equal scores are ranked by ascending id, null ids last. Documents without a
    score above 0 never appear, so a query without a known term has no row. Queries keep their
    columns, except those of the three names; queries of equal id are answered one by one.
    """
    documents, words = index.filter("term = ''").agg(F.sum("documents"), F.sum("words")).first()
    rows = numbered(queries)
    asked = rows.select(F.col("row").alias("query"), F.explode(F.array_distinct(terms_of(F.col("doc").getField(text)))).alias("term"))
    asked = stored(asked, "lexical-queries")
    known = index.select("term", "documents").join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * (documents or 0) + 2) / (2 * F.col("df") + 1)))
    block = F.shiftright("query", QUERY_BITS)
    wanted = asked.join(known, "term").groupBy(block.alias("queries_block"), "term", weight.alias("weight")).agg(F.collect_list("query").alias("queries"))
    every = asked.select(block.alias("queries_block"), F.lit("").alias("term"), F.lit(0).cast("long").alias("weight"), F.array().cast("array<long>").alias("queries"))
    wanted = stored(wanted.filter("weight > 0").unionByName(every.distinct()), "lexical-terms")
    lists = index.join(wanted, "term").repartition("queries_block", "shard").sortWithinPartitions("queries_block", "shard", "term")
    found = lists.select("queries_block", "shard", "heads", "pairs", "postings", "weight", "queries").mapInPandas(
        lambda batches: _search(batches, k, documents, words), "query long, doc_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= k).withColumnRenamed("query", "row")
    return unpacked(rows.join(best, "row"), rank=F.col("rank"), doc_id=F.nullif("doc_id", F.lit(_NO_ID)), score=F.col("score"))
