"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, decides over all of them, and is
written as Parquet before the next reads it, so a run can resume at any stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import new_work_dir
from shopstream.llm.language_id import CHANCE_SCORE, UNDETERMINED, language_of, learn_languages
from shopstream.llm.packing import pack_documents
from shopstream.llm.pieces import tokenizer_file
from shopstream.llm.simhash_dedup import group_near_duplicates
from shopstream.llm.substring_dedup import remove_repeated_passages
from shopstream.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages, as its labels teach them.

    Texts without a letter go, and those that resemble none of the languages more than
    by chance. Without any label, all texts with a letter stay.
    """
    filters = learn_languages(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("found", language_of(F.col("text"), filters))
    return found.filter((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= CHANCE_SCORE)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id in each group of near-duplicates, the first of equal ids."""
    return group_near_duplicates(docs).filter("kept").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those with no word left go."""
    cut = remove_repeated_passages(docs).filter("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``sf_dir`` and returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
