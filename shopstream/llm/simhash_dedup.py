"""Groups near-duplicate documents by their SimHash fingerprints.

Fingerprints that differ in few bits agree in some blocks of bits, so only those with
equal blocks meet. Each carries a pivot table: its Hamming distances to a set of
reference fingerprints. Distances obey the triangle inequality, so a pair whose tables
differ anywhere by more than the bits allowed is discarded; survivors are verified. A
block value that too many fingerprints share, as in a large family of edited copies,
is left out of the pairs: there each fingerprint is listed under every value one bit
away, and those listed under the same value are linked to one of them.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from shopstream.llm.components import connected_components
from shopstream.llm.tables import numbered, release_memory, settled, unpacked

SHINGLE_WORDS = 3
#: Bits in which linked fingerprints may differ; the listing one bit away needs it to be two.
MAX_BITS = 2
#: Blocks of 16 bits; two changed bits leave two of the four unchanged.
BLOCKS = 4
#: Fingerprints under one block value that are still compared in pairs.
PAIRED = 200
#: References of the pivot tables: 64-bit values spread evenly by the golden ratio's fraction.
PIVOTS = [(i * 0x9E3779B97F4A7C15) % 2**64 - 2**63 for i in range(1, 17)]
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], 42) for a, b in zip([0, *ends], ends[shingle - 1 :] or ends[-1:])]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(np.array(hashes[at : at + (1 << 16)], np.uint64).view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(np.int64)[0])


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    release_memory()
    return pa.array([fingerprint(text.as_py()) for text in texts], pa.int64())


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fingerprint`` values within MAX_BITS of each other."""
    value = F.col("fingerprint")
    parts = [F.shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF) for i in range(BLOCKS)]
    keys = [
        F.lit(n << 32).bitwiseOR(F.shiftleft(parts[i], 16)).bitwiseOR(parts[j])
        for n, (i, j) in enumerate(combinations(range(BLOCKS), BLOCKS - MAX_BITS))
    ]
    met = prints.select("fingerprint", F.explode(F.array(*keys)).alias("block"))
    met = settled(met.withColumn("n", F.count("*").over(Window.partitionBy("block"))).filter("n > 1"))

    to_pivots = F.array(*(F.bit_count(value.bitwiseXOR(F.lit(pivot))) for pivot in PIVOTS))
    few = met.filter(F.col("n") <= PAIRED).select("block", "fingerprint", to_pivots.alias("pivots"))
    apart = F.array_max(F.zip_with("a.pivots", "b.pivots", lambda x, y: F.abs(x - y)))
    pairs = (
        few.alias("a")
        .join(few.alias("b"), (F.col("a.block") == F.col("b.block")) & (F.col("a.fingerprint") < F.col("b.fingerprint")))
        .filter(apart <= MAX_BITS)
        .filter(F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= MAX_BITS)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    )
    flips = [0, *(1 << bit for bit in range(63)), -(1 << 63)]
    near = met.filter(F.col("n") > PAIRED).select("fingerprint").distinct()
    near = near.select("fingerprint", F.explode(F.array(*(value.bitwiseXOR(F.lit(flip)) for flip in flips))).alias("near"))
    first = near.groupBy("near").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).filter("n > 1")
    return pairs.union(near.join(first, "near").filter("a < fingerprint").select("a", "fingerprint")).distinct()


def group_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``fingerprint`` (long), ``group_key``, ``component_id`` and ``kept``.

    A fingerprint is the SimHash of all 3-word shingles of the whole text, ASCII letters
    in lower case; documents within two bits are linked, and a group is what links
    reach. Texts without a word, null ones too, have fingerprint zero and are linked
    like others. ``group_key`` (long, one of the group's fingerprints) tells groups apart
    even where ids are null or repeat. ``component_id`` is the group's smallest id, null if
    it has none, and ``kept`` marks the one row to keep: that of smallest id, the first of
    equal ones. Columns of the four names are replaced; no row is dropped.
    """
    rows = numbered(docs)
    marked = settled(rows.select("row", F.col("doc").getField(doc_id).alias("id"), _fingerprints(F.col("doc").getField(text)).alias("fingerprint")))
    prints = marked.groupBy("fingerprint").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first"))
    roots = connected_components(linked_fingerprints(prints))
    grouped = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("least"))
    groups = grouped.join(smallest, "root").select("fingerprint", "root", "least")
    found = rows.join(marked.join(groups, "fingerprint").select("row", "fingerprint", "root", "least"), "row")
    return unpacked(
        found,
        fingerprint=F.col("fingerprint"),
        group_key=F.col("root"),
        component_id=F.col("least.id"),
        kept=F.col("row") == F.col("least.row"),
    )
