"""Training-data jobs over a folder of Parquet tables.

Each applies one operator to a whole table and returns digests of its result beside the
ids, which are cheap to keep and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import new_work_dir
from shopstream.llm import bpe
from shopstream.llm.chat_format import rotate_perspectives
from shopstream.llm.embedding_dedup import group_near_vectors
from shopstream.llm.fingerprints import compare_with_edits
from shopstream.llm.html_text import extract_main_text
from shopstream.llm.language_id import language_of, learn_languages
from shopstream.llm.lexical_search import index_documents, search
from shopstream.llm.packing import pack_documents
from shopstream.llm.pieces import tokenizer_file
from shopstream.llm.simhash_dedup import group_near_duplicates
from shopstream.llm.substring_dedup import remove_repeated_passages
from shopstream.llm.suffix_dedup import remove_repeated_strings
from shopstream.llm.warc import archive_records, page_of, page_records, read_warc, restore_records, write_warc
from shopstream.llm.whitening import whiten
from shopstream.sources.tables import read_table


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 50-word passages of earlier ones; digests are of the kept words joined by one space."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents encoded by the multilingual byte-level vocabulary, and decoded again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode_and_decode(F.col("text"), ranks).alias("coded"))
    return docs.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered for each participant as the assistant."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Syncmer fingerprints of documents against edited copies and other documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return compare_with_edits(docs).drop("text")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them by a hash of their ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = learn_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), filters).alias("found")).select("doc_id", "held_out", "found.*")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings grouped by a cosine of 0.95 or more."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return group_near_vectors(vectors).drop("embedding")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints within two bits."""
    groups = group_near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    index = index_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return search(index, read_table(spark, tables_dir, "benchmark").select("item_id", "text")).drop("text")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings on their first eight principal components, each of unit variance."""
    return whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written as WARC files, archived with equal payloads stored once, and restored."""
    folder = new_work_dir(spark, "warc")
    write_warc(page_records(read_table(spark, tables_dir, "pages")), f"{folder}/files")
    archive_records(read_warc(spark, f"{folder}/files"), f"{folder}/archive")
    return restore_records(spark, f"{folder}/archive").select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of(F.col("refers_to")).alias("refers_to")
    )
