"""The text operators applied to the stored tables.

Each function takes a session and a folder of tables named ``<name>.parquet``
and returns one row per document or page unless it says otherwise. The
environment variable TOKENIZER_DIR names the folder of the tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm import (bpe_codec, decontamination, exact_dedup, html_text, language_id, near_dedup,
                             personal_data, quality, secret_scan, token_counts, warc_archive)
from fleetstream.sources.tables import table_path

MAX_TOKENS = 2048
#: documents with a lower score are taken for bad ones
MIN_QUALITY = 0.3


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of MAX_TOKENS."""
    docs = token_counts.with_token_counts(_read(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _read(spark, tables_dir, "documents").withColumn("held_out", language_id.held_out(F.col("doc_id")))
    model = language_id.fit(docs.where("not held_out"))
    return language_id.with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.with_main_text(_read(spark, tables_dir, "pages"), html_text.train(spark))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical documents and which one stays."""
    return exact_dedup.exact_groups(_read(spark, tables_dir, "documents"))


def near_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by similar sets of four-word shingles."""
    return near_dedup.near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=4)


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = bpe_codec.round_trip(_read(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_columns(spans: str, counted: tuple[str, ...]) -> list[Column]:
    """Counts of the given kinds, the digest of their spans, and all spans as text."""
    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{k}") for k in counted]
    base = F.filter(spans, lambda s: s["kind"].isin(*counted))
    return [*counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans")]


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: identifiers, and terms that reveal them."""
    docs = personal_data.find_personal_data(_read(spark, tables_dir, "documents"))
    return docs.select("doc_id", *_span_columns("spans", personal_data.KINDS[:4]))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, look their URLs up in the index and read the records back."""
    pages = _read(spark, tables_dir, "pages")
    index = warc_archive.build_index(warc_archive.write_archives(pages))
    records = warc_archive.read_records(warc_archive.look_up(index, pages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: known forms, and random strings."""
    docs = secret_scan.with_secrets(_read(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", *_span_columns("secrets", secret_scan.KINDS[:3]))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark texts found in documents: one row for each document and benchmark text."""
    return decontamination.find_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs, labels = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels")
    scored = quality.with_quality(docs, quality.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))
