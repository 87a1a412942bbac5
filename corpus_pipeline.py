"""Preparation of a document corpus for training: from raw documents to packed sequences.

Each stage takes the session, the documents that the stage before it kept and
the data folder, and returns what it keeps, with the same columns. The last
one returns the place of every document's tokens in training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetwise.llm import exact, language, mixing, packing, simhash
from targetwise.session import fresh_output_path
from targetwise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language; those without a letter have none.

    Without any labelled document no language can be learned, so every document with a letter stays.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_wrapped(docs, "text"), profiles)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each text."""
    return _without(docs, lambda rows: exact.exact_duplicates(rows).where("not kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, lambda rows: simhash.near_duplicates(rows).where("doc_id <> component_id"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share, in training order."""
    return mixing.mix(_wrapped(docs, "doc_id", "text", "source")).select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _wrapped(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Each document whole in column ``row``, beside what an operator reads, so that no name clashes with its own."""
    return docs.select(F.struct(*docs.columns).alias("row"), *columns)


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drop the rows that ``find`` returns.

    Ids may be null or repeated, so a row is told apart by its place in the
    Parquet files that ``docs`` was read from, after its id.
    """
    place = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index")
    dropped = find(docs.select(place.alias("doc_id"), "text"))
    return _wrapped(docs, place.alias("place")).join(
        dropped.select(F.col("doc_id").alias("place")), "place", "left_anti").select("row.*")


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("distinct_contents", distinct_contents),
    ("weighted_sources", weighted_sources),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_output_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
