"""From raw documents to training tokens, in five stages.

    python -c "import corpus_pipeline as c; c.run(spark, tables_dir)"

Each stage takes the documents that the stage before it kept, removes some of
them, and returns the rest with all their columns; the last one returns the
tokens. Every stage's result is stored, so a run that fails loses one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm import bpe_codec, decontamination, exact_dedup, language_id, near_dedup
from fleetstream.llm.stages import stored
from fleetstream.sources.tables import table_path

#: a document whose most probable language is less probable than this is in none of them
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in one of the languages that their labels name."""
    model = language_id.fit(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.with_language(docs.select(F.struct(*docs.columns).alias("doc"), F.col("text")), model,
                                      known_only=True)
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return kept.select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of identical documents."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark text."""
    return decontamination.drop_leaking(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document that is left, and their number."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe_codec.encode(docs, path, keep=["doc_id", "lang", "source"])
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
