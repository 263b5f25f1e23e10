"""Documents in languages that no label names. The odd texts are made up for the test."""

import random
import string

from pyspark.sql import functions as F

import corpus_pipeline
from fleetstream.llm import language_id
from fleetstream.sources.tables import table_path


def test_only_unlearned_languages_are_rejected(spark, sf01):
    rnd = random.Random(8)
    odd = ["Tämä on suomenkielinen lause, jossa kerrotaan pitkästä talvesta ja lumisista metsistä järven rannalla.",
           "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
           "Все люди рождаются свободными и равными в своем достоинстве и правах.",
           " ".join("".join(rnd.choices(string.ascii_lowercase, k=7)) for _ in range(30))]
    docs = spark.read.parquet(table_path(sf01, "documents")).select("doc_id", "text", "lang")
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(odd)], docs.schema)
    kept = corpus_pipeline.known_language(spark, docs.unionByName(more), sf01)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()


def test_texts_without_a_letter_and_odd_tables(spark, sf01):
    docs = spark.read.parquet(table_path(sf01, "documents")).where("doc_id < 200")
    model = language_id.fit(docs)
    odd = spark.createDataFrame([(i, t, "x", 9.0) for i, t in enumerate(["½ ²", "12 _ -", "", None, "des écoles et des maisons"])],
                                "doc_id long, text string, lang_pred string, score double")
    got = [(r.lang_pred, r.score) for r in language_id.with_language(odd, model).orderBy("doc_id").collect()]
    assert got[:4] == [("und", 0.0)] * 4 and got[4][0] == "fr"
    assert language_id.with_language(odd.limit(0), model).count() == 0
    unlearned = language_id.with_language(odd, language_id.fit(docs.limit(0)))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}
