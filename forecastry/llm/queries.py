"""The corpus operators applied to whole tables.

Every job takes ``(spark, tables_dir)`` and returns one row per document, page,
vector or piece, with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from . import (archive, bpe, fingerprints, lexical_search, licenses, line_templates, ngram_join, packing, pii, quality, repeats,
               vector_join)
from .common import read_table


def vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a vocabulary file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, and SHA-256 of the ids and of the decoded text, per document."""
    return bpe.encoding_report(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json", tokenizers))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and place there."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json", tokenizers))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wording and labels per document."""
    return licenses.license_report(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by 90 % of their three-word shingles, with their component."""
    return ngram_join.link_near_copies(read_table(spark, tables_dir, "documents"), n=3, percent=90)


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped per document, and its text's length and SHA-256 without them."""
    return (line_templates.drop_recurring_lines(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "lines_dropped", F.length("text").alias("n_chars_kept"), F.sha2("text", 256).alias("text_sha256")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts, a digest and all spans."""
    return pii.span_report(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy."""
    return fingerprints.edit_report(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality per document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scores = quality.score_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.93 or more."""
    return (vector_join.link_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.93)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report the records read back."""
    path = os.path.join(fresh_work_dir(spark, "web_archive"), "archive")
    archive.write_archive(read_table(spark, tables_dir, "pages"), path)
    return archive.record_report(archive.read_archive(spark, path))


def without_long_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per document, those within 35 words that stand elsewhere too, and the SHA-256 of the others."""
    return (repeats.drop_repeats(read_table(spark, tables_dir, "documents"), words=35)
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)
