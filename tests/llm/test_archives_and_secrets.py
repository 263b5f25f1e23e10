"""Page archives read back, secrets against plain patterns, and the whole
corpus pipeline. All texts, addresses and credentials are made up for the test."""

import base64
import hashlib
import os
import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from fleetstream.llm import secret_scan, warc_archive

PAGES = [(1, "http://www.one.example/a", "<p>same</p>"), (2, "https://two.example/", "<p>same</p>"),
         (3, "http://one.example/b?x=1#y", "é😀" * 50_000), (4, None, None), (5, "", ""), (6, "not a url", "<p>same</p>"),
         (None, "http://one.example/c", "no id"), (7, "http://one.example/a", "other\r\n\r\ntext")]


def _pages(spark, rows):
    # columns named like the archive's own must not disturb it
    return spark.createDataFrame([(*r, "x", 0) for r in rows],
                                 "page_id long, url string, html string, sha1 string, first int")


def test_archived_pages_are_read_back(spark):
    pages = _pages(spark, PAGES)
    index = warc_archive.build_index(warc_archive.write_archives(pages))
    got = {r["page_id"]: r for r in warc_archive.read_records(warc_archive.look_up(index, pages)).collect()}
    assert len(got) == len(PAGES)
    refers = {2: 1, 6: 1, 5: 4}
    for page_id, url, html in PAGES:
        r, payload = got[page_id], (html or "").encode()
        assert (r["url"], r["payload_bytes"], r["refers_to"]) == (url, len(payload), refers.get(page_id))
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["record_type"] == ("revisit" if page_id in refers else "response")
        assert r["payload"] == (None if page_id in refers else payload)


def test_a_lookup_unpacks_only_the_blocks_it_needs(spark, monkeypatch):
    monkeypatch.setattr(warc_archive, "BLOCK_LINES", 4)
    monkeypatch.setattr(warc_archive, "SHELF_BLOCKS", 2)
    many = [(i, f"http://site{i % 40:02}.example/", str(i)) for i in range(200)]
    many += [(i, "http://site07.example/", str(i)) for i in range(200, 240)]  # more than a shelf holds
    index = warc_archive.build_index(warc_archive.write_archives(_pages(spark, many)))
    key = warc_archive.url_key("http://site07.example/")
    needed = (F.col("first_key") <= key) & (F.col("last_key") >= key)
    assert 0 < index.where(needed).count() < index.count() / 2
    damaged = index.withColumn("lines", F.when(needed, F.col("lines")).otherwise(F.lit(b"no zlib data")))
    urls = spark.createDataFrame([("http://www.site07.example:80/",), ("http://site07.example/",), ("http://absent.example/",)], "url string")
    assert sorted(r.page_id for r in warc_archive.look_up(damaged, urls).collect()) == [
        i for i, url, _ in many if url == "http://site07.example/"]


def test_empty_archive(spark):
    index = warc_archive.build_index(warc_archive.write_archives(_pages(spark, PAGES).limit(0)))
    assert warc_archive.read_records(warc_archive.look_up(index, _pages(spark, PAGES))).count() == 0


def test_secrets_match_plain_patterns(spark):
    rnd = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    key = "".join(rnd.choices(letters, k=40))
    texts = [None, "", "é password = 'hunter2hunter2' Token:abc", "API-KEY=abcdefg apikey: \"abcdefg\" api_key=short",
             "AKIA" + "A1" * 8 + " AKIA" + "B" * 15, "0" * 23 + " " + "a1" * 12 + "G" + "b" * 30,
             "digest " + hashlib.sha256(b"x").hexdigest().upper(), f"see {key} there", f"secret={key}",
             "internationalization2internationalization", "plain words " * 20_000 + key]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]]
             for r in secret_scan.with_secrets(docs, ranks).collect()}
    forms = [("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
              lambda m: len(m[2]) >= 6),
             ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end(), kind) for k, (kind, form, holds) in enumerate(forms)
                      for m in re.finditer(form, text or "") if holds(m))
        assert [s for s in found[i] if s[0] != "random"] == [(kind, a, b) for a, _, b, kind in want], text
    by_chance = {i: [(a, b) for kind, a, b in spans if kind == "random"] for i, spans in found.items()}
    assert {i for i, spans in by_chance.items() if spans} == {7, 10}
    assert by_chance[7] == [(4, 44)]


def test_pipeline_keeps_one_of_each_text_and_no_benchmark(spark, tmp_path):
    rnd = random.Random(5)
    words = {"en": [f"the{a}ing" for a in "bcdfghjklmnpqrstvwxz"], "fi": [f"yö{a}ää" for a in "bcdfghjklmnpqrstvwxz"]}
    texts = [(lang, " ".join(rnd.choices(words[lang], k=80))) for lang in ("en", "fi") for _ in range(60)]
    item = " ".join(rnd.choices(words["en"], k=60))
    near = texts[3][1].rsplit(" ", 1)[0] + " theyend"
    rows = texts + [texts[0], texts[0], ("en", near), ("en", f"{texts[5][1]} {item}"), ("en", None), ("en", "12 34")]
    docs = spark.createDataFrame([(i, t, lang, "web") for i, (lang, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    first_copy, near_copy, leak, empty, digits = {0, 120, 121}, {3, 122}, 123, 124, 125
    assert len(first_copy & set(kept)) == 1 and len(near_copy & set(kept)) == 1
    assert not {leak, empty, digits} & set(kept)
    assert set(range(120)) - first_copy - near_copy <= set(kept)
    assert all(r["n_tokens"] == len(r["token_ids"]) > 0 for r in kept.values())
