"""Identifies the language of texts with language-bitmask Bloom filters.

For each language, a Bloom filter holds its frequent n-grams. The filters are
bit-sliced: place i of one table holds bit i of every filter, as a mask over the
languages, so looking up an n-gram once tells all languages that have it. Each
language's count of n-grams found is corrected for those that its filter reports
wrongly, which follows from how full it is; the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.llm.tables import release_memory

#: Bytes in an n-gram of the lower-cased text.
GRAM_BYTES = 5
#: Labelled texts of each language that are learned from, about; drawn evenly from all.
SAMPLED_TEXTS = 3000
#: The most frequent n-grams of each language that its filter holds.
GRAMS_PER_LANGUAGE = 20_000
#: Places in a filter, a power of two, and places that an n-gram sets.
FILTER_BITS, HASHES = 1 << 19, 2
#: An n-gram counts for a language if it is this frequent there against where it is most frequent.
LEAST_SHARE = 0.2
UNDETERMINED = "und"
#: Scores below this are no better than chance. With German, English, Spanish and French learned,
#: prose in other languages scored 0.09 at most, and 2,499 held-out documents 0.27 at least.
CHANCE_SCORE = 0.1
_MULTIPLIERS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]


def grams(text: str) -> Iterator[np.ndarray]:
    """The n-grams of a text as integers, in blocks that bound the memory for a long one."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    for at in range(0, len(data) - GRAM_BYTES + 1, 1 << 20):
        block = data[at : at + (1 << 20) + GRAM_BYTES - 1].astype(np.uint64)
        size = len(block) - GRAM_BYTES + 1
        packed = block[:size].copy()
        for shift in range(1, GRAM_BYTES):
            packed <<= np.uint64(8)
            packed |= block[shift : shift + size]
        yield packed


def _places(packed: np.ndarray) -> Iterator[np.ndarray]:
    shift = np.uint64(64 - FILTER_BITS.bit_length() + 1)
    return ((packed * np.uint64(multiplier) >> shift).astype(np.int64) for multiplier in _MULTIPLIERS[:HASHES])


@dataclass
class LanguageFilters:
    """The bit-sliced filters. ``table`` has a row of masks for each 64 languages."""

    languages: list[str]
    table: np.ndarray
    wrong: np.ndarray

    @classmethod
    def of(cls, frequent: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(frequent)
        table = np.zeros((-(-len(languages) // 64), FILTER_BITS), np.uint64)
        wrong = []
        for n, language in enumerate(languages):
            mask = np.zeros(FILTER_BITS, bool)
            for places in _places(frequent[language]):
                mask[places] = True
            table[n // 64] |= mask.astype(np.uint64) << np.uint64(n % 64)
            wrong.append(mask.mean() ** HASHES)
        return cls(languages, table, np.array(wrong))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the text's n-grams; ``und`` if there is no letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found, total = np.zeros(len(self.languages)), 0
        for packed in grams(text if len(text.encode()) >= GRAM_BYTES else text.center(GRAM_BYTES)):
            first, *others = _places(packed)
            total += len(packed)
            for row, masks in enumerate(self.table):
                hits = masks[first]
                for places in others:
                    hits &= masks[places]
                for n in range(row * 64, min(row * 64 + 64, len(self.languages))):
                    found[n] += np.count_nonzero(hits & np.uint64(1 << n % 64))
        shares = np.clip((found / total - self.wrong) / (1 - self.wrong), 0, 1)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        release_memory()
        for language, texts in batch.groupby("lang")["text"]:
            seen = [np.unique(block) for text in texts for block in grams(text)]
            if seen:
                values, counts = np.unique(np.concatenate(seen), return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": values.astype(np.int64), "n": counts})


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageFilters:
    """Filters for the languages of ``labelled``, learned from about SAMPLED_TEXTS texts of each.

    Rows with a null text or language are skipped. What reaches the driver is bounded by
    GRAMS_PER_LANGUAGE for each language.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    sample = known.sampleBy("lang", {name: min(1.0, SAMPLED_TEXTS / size) for name, size in sizes.items()}, seed=7)
    counts = sample.mapInPandas(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.create_map(*(F.lit(x) for name, size in sizes.items() for x in (name, float(min(size, SAMPLED_TEXTS))))) if sizes else F.lit(None)
    if not sizes:
        return LanguageFilters.of({})
    rates = counts.withColumn("rate", F.col("n") / share[F.col("lang")])
    typical = rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).filter(F.col("rate") >= F.col("most") * LEAST_SHARE)
    ranked = typical.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("rate"), "gram")))
    frequent = ranked.filter(F.col("place") <= GRAMS_PER_LANGUAGE).select("lang", "gram").toPandas()
    return LanguageFilters.of({name: group.to_numpy().astype(np.uint64) for name, group in frequent.groupby("lang")["gram"]})


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """A struct (lang_pred, score) for each whole text, by the given filters."""

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        release_memory()
        found = [filters.predict(text.as_py()) for text in texts]
        columns = [pa.array([language for language, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predicted(text)
