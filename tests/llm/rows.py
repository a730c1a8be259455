"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " ", "\n", "a", "...", "x" * 3000, " " * 2000 + "end", "one two", "Ünï çödé 日本語 ٣ ²", "a\x0bb\x0cc d e", "<|endoftext|> it's"]


def prose(random_: random.Random, words: int) -> str:
    """Words of random syllables, so that long passages don't recur by chance."""
    syllables = ["ba", "ko", "ti", "ru", "ne", "so", "mé", "la"]
    return " ".join("".join(random_.choices(syllables, k=random_.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], partitions: int = 3) -> DataFrame:
    """The texts with ids in order, and columns whose names operators use themselves."""
    rows = [(n, text, n % 5, "kept") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, n_words string").repartition(partitions, "doc_id").sortWithinPartitions("doc_id").checkpoint()
