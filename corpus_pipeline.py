"""From raw documents to packed training sequences, a stage at a time.

Every stage takes all documents that the one before it kept. The first four return them with the same
columns; the last returns where each document's tokens lie in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.decontamination import without_leaks
from clickcast.llm.exact_duplicates import without_exact_duplicates
from clickcast.llm.language_id import UNKNOWN, learn_languages, with_language
from clickcast.llm.near_duplicates import without_near_duplicates
from clickcast.llm.packing import pack_documents
from clickcast.llm.tables import stored
from clickcast.llm.tokens import tokenizer_path
from clickcast.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Languages to keep; None keeps all that the documents are labelled with.
LANGUAGES: tuple[str, ...] | None = None


def known_language(spark: SparkSession, docs: DataFrame, folder: str, languages: tuple[str, ...] | None = LANGUAGES) -> DataFrame:
    """Keep documents in one of ``languages``, judged by their text, and tell the language of unlabelled ones.

    Null texts and texts without a letter have no language and go. A null ``lang`` is filled with the
    language found; given labels stay. Without any labelled text no language can be told: then all texts
    with a letter stay as they are.
    """
    model = learn_languages(docs.select("text", "lang"))
    if not model.samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = with_language(docs.select(F.struct("*").alias("document"), "text"), model).where(F.col("lang_pred") != UNKNOWN)
    if languages is not None:
        found = found.where(F.col("lang_pred").isin(*languages))
    told = F.coalesce(F.col("document.lang"), F.col("lang_pred"))
    return found.select(F.col("document").withField("lang", told).alias("document")).select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents that differ in white space only."""
    return without_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return without_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_path(), end_id=0, capacity=SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("benchmark leaks", clean_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
