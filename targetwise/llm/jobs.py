"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetwise.llm import (bpe, divergence, embeddings, exact, html_text, language, licenses, mixing, packing, phrases, secrets,
                            simhash, suffix_tree)
from targetwise.session import fresh_output_path
from targetwise.sources.tables import read_table


def _remainder(of: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % of


def _tokenizer(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, to trace what may be used and how."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(_remainder(4) != 2))
    found = language.identify(docs.select("doc_id", "text", (_remainder(4) == 2).alias("held_out")), profiles)
    return found.drop("text")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with each vector's number of links."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a training mix of all sources takes, in training order."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"),
    ).orderBy("position", "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without what surrounds it."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", "n_chars")


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row that stays for each document, and how many documents share its text."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", (_remainder(10) == 0).alias("held_out"), "text")
    return suffix_tree.score_texts(docs, docs.where(~F.col("held_out")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 1,024 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir))


def leaked_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Credentials in every document; ``ledger`` is the folder of an earlier scan's ledger to go on with."""
    return secrets.find_secrets(read_table(spark, data_dir, "documents"), ledger or fresh_output_path(spark, "secret-ledger"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to.

    Two runs, or two vocabularies' files, can be compared by these digests, and a document survives
    tokenization unchanged if the second one is that of its text.
    """
    tokens = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokens), tokens)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most closely bound phrases of each language, as candidates for a vocabulary or for boilerplate."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words set each one off."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
