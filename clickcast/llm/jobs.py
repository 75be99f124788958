"""Jobs over the text tables of a data folder, one function of ``(spark, folder)`` each.

Each applies one operator to its whole table and derives a small digest of the operator's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm import packing, record_files
from clickcast.llm.decontamination import find_leaks
from clickcast.llm.exact_duplicates import exact_duplicates
from clickcast.llm.language_id import learn_languages, with_language
from clickcast.llm.main_text import extract_main_text
from clickcast.llm.near_duplicates import near_duplicates
from clickcast.llm.nearest_vectors import nearest_vectors
from clickcast.llm.partial_matching import score_texts
from clickcast.llm.ranked_search import search_documents
from clickcast.llm.sharding import shard_by_bytes, text_order_key
from clickcast.llm.web_archive import merge_captures, read_archives, write_archives
from clickcast.llm.tables import stored
from clickcast.llm.tokens import tokenizer_path
from clickcast.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SHARDS = 8
#: 2026-01-01 00:00 UTC, in seconds since 1970.
FIRST_CAPTURE = 1_767_225_600


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to record files, read them back, and check-sum them."""
    docs = read_table(spark, folder, "documents")
    index = record_files.write_token_records(docs, tokenizer_path(), end_id=2)
    crc = F.crc32("ids").alias("ids_crc32")
    records = record_files.read_token_records(index).select("part", "offset", "doc_id", "n_tokens", crc)
    return record_files.with_token_starts(stored(records, "token-digests")).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_path(), end_id=0, capacity=SEQUENCE_TOKENS)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal bytes; equal texts lie together unless a boundary cuts their group."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        text_order_key(text, F.col("doc_id")).alias("key"))
    return shard_by_bytes(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that has not seen a quarter of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _id_remainder(4) == 2)
    model = learn_languages(docs.where("not held_out").select("text", "lang"))
    return with_language(docs.select("doc_id", "text", "held_out"), model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the best overlap of each pair."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _id_remainder(parts: int) -> Column:
    """A document's place in a fixed split by id; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is for a model that has not seen a fifth of them."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs.select("doc_id", "text", (_id_remainder(5) == 1).alias("held_out")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and index all captures in order.

    The table has no capture times: pages count as captured a second apart, in the order of ids.
    """
    pages = read_table(spark, folder, "pages")
    captured_at = F.lit(FIRST_CAPTURE) + F.coalesce("page_id", F.lit(0))
    archives = write_archives(pages.withColumn("captured_at", captured_at))
    return merge_captures(stored(read_archives(archives), "captures"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit the words of each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
