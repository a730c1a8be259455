"""Fingerprints of documents from closed syncmers.

A run of five words is a closed syncmer if the smallest word hash in it is at either
edge. Whether it is depends on the run alone, not on what surrounds it, so an edit moves
or removes only the anchors it touches, and equal passages keep equal anchors. The
smallest hashes of a document's syncmers are its fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.llm.tables import numbered, settled, unpacked

#: Words in a syncmer, and syncmer hashes in a fingerprint.
SYNCMER_WORDS, SKETCH = 5, 64


def sketch(text: Column) -> Column:
    """The SKETCH smallest distinct 31-bit hashes of the text's closed syncmers, in order.

    A text of fewer than five words has one hash, of all its words; one without a word,
    or null, has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def syncmers(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(hashes) - SYNCMER_WORDS + 1), lambda at: F.slice(hashes, at, SYNCMER_WORDS))
        closed = F.filter(runs, lambda run: F.array_min(run) == F.least(run[0], run[SYNCMER_WORDS - 1]))
        return F.when(F.size(hashes) >= SYNCMER_WORDS, closed).when(F.size(hashes) > 0, F.array(hashes)).otherwise(F.array().cast("array<array<bigint>>"))

    # The one-element array lets the hashes be computed once and used by name.
    found = F.flatten(F.transform(F.array(hashes), syncmers))
    return F.slice(F.array_sort(F.array_distinct(F.transform(found, lambda run: F.xxhash64(run).bitwiseAND(0x7FFFFFFF).cast("int")))), 1, SKETCH)


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda value: F.lower(F.lpad(F.hex(value), 8, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of common syncmers, from 0 to 1, estimated on the smallest of both; 1 for two empty sketches."""
    smallest = F.slice(F.array_sort(F.array_union(one, other)), 1, SKETCH)
    common = F.size(F.array_intersect(smallest, F.array_intersect(one, other)))
    return F.when(F.size(smallest) == 0, 1.0).otherwise(common / F.size(smallest))


def successors(ids: DataFrame) -> DataFrame:
    """(row, next): each row's successor by descending ``id``; the first follows the last.

    ``ids`` has distinct ``row`` and any ``id``, nulls last, ties by row. Ranges of the order
    find successors apart; only one row of each range is looked at in one place.
    """
    ordered = settled(ids.repartitionByRange(F.desc_nulls_last("id"), "row").withColumn("range", F.spark_partition_id()))
    order = [F.desc_nulls_last("id"), F.col("row")]
    place = Window.partitionBy("range").orderBy(*order)
    within = ordered.select("row", "range", F.lead("row").over(place).alias("next"), F.row_number().over(place).alias("place"))
    firsts = within.filter("place = 1").select("range", F.col("row").alias("first"))
    everything = Window.partitionBy(F.lit(0)).orderBy("range")
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("range", F.coalesce(F.lead("first").over(everything), F.first("first").over(whole)).alias("after"))
    return within.join(F.broadcast(after), "range").select("row", F.coalesce("next", "after").alias("next"))


def compare_with_edits(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, and how alike they are.

    The edit replaces the last third of a text's characters by as many from the start of
    the next document, in descending order of id. Adds ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to
    the edited copy and to the next document), replacing columns of these names. A null
    text counts as empty. No row is dropped; a lone document is its own successor.
    """
    rows = numbered(docs)
    texts = rows.select("row", F.coalesce(F.col("doc").getField(text), F.lit("")).alias("text"))
    follows = successors(rows.select("row", F.col("doc").getField(doc_id).alias("id")))
    thirds = texts.select("row", F.floor(F.length("text") / 3).cast("int").alias("third"))
    wanted = follows.join(thirds, "row").select(F.col("row").alias("for"), "next", "third")
    heads = texts.join(wanted, texts["row"] == wanted["next"]).select(
        F.col("for").alias("row"), "next", "third", F.substring("text", F.lit(1), F.col("third")).alias("head")
    )
    edited = texts.join(heads, "row").select(
        "row", "next", F.length("text").cast("long").alias("n_chars"), "text",
        F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("third")), "head").alias("edited"),
    )
    sketched = settled(
        edited.select("row", "next", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("edited"))
    )
    following = sketched.select(F.col("row").alias("next"), F.col("own").alias("other"))
    found = rows.join(sketched.join(following, "next"), "row")
    return unpacked(
        found,
        n_chars=F.col("n_chars"),
        edited_sha256=F.col("edited_sha256"),
        fingerprint=fingerprint(F.col("own")),
        edited_fingerprint=fingerprint(F.col("edited")),
        near_edited=likeness(F.col("own"), F.col("edited")),
        near_next=likeness(F.col("own"), F.col("other")),
    )
