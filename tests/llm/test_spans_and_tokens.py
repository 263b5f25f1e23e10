"""Personal data and tokens against plain versions. All values are made up."""

import hashlib
import os
import re

from fleetstream.llm import bpe_codec, personal_data, queries, token_counts

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def test_identifiers_match_plain_patterns(spark, sf01):
    odd = ["a@b a@b@c.d x@y.z_q@r.s é4111 1111 1111 1111", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", None, "",
           "+1 (555) 010-9999 +12 4111-1111-1111-1111 5", "😀 me@example.org,you@example.org.", "1 2 " * 3000]
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-k - 1, t) for k, t in enumerate(odd)], "doc_id long, text string"))
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] != "term"]
             for r in personal_data.find_personal_data(docs).select("doc_id", "spans").collect()}
    for r in docs.collect():
        want = sorted((m.start(), k, m.end(), kind) for k, (kind, form) in enumerate(FORMS.items())
                      for m in re.finditer(form, r["text"] or "") if holds(kind, m[0]))
        assert found[r["doc_id"]] == [(kind, a, b) for a, _, b, kind in want], r


def test_tokens_match_the_library(spark, sf01):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    rows = [(k, t) for k, t in enumerate([None, "", "a<|endoftext|>b", "It's  ÉΣ\x1c１ ", "x" * 70_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").where("doc_id between 100 and 200"))
    counted = token_counts.with_token_counts(docs, f"{folder}/word_bpe_49k.json")
    both = bpe_codec.decode(bpe_codec.encode(counted, f"{folder}/byte_bpe_50k.json"), f"{folder}/byte_bpe_50k.json")
    words, pieces = (Tokenizer.from_file(f"{folder}/{n}.json") for n in ("word_bpe_49k", "byte_bpe_50k"))
    for r in both.collect():
        text = r["text"] or ""
        assert r["n_tokens"] == len(words.encode(text, add_special_tokens=False).ids)
        assert r["token_ids"] == pieces.encode(text, add_special_tokens=False).ids
        assert r["decoded"] == text


def test_languages_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf01).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) / len(rows) > 0.9


def test_digests_of_a_round_trip_and_clashing_columns(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [None, "", "a<|endoftext|>b", "É 12\n" * 9000, "�\U0001f600"]
    docs = spark.createDataFrame([(i, t, [i]) for i, t in enumerate(texts)], "doc_id long, text string, token_ids array<int>")
    encoded = bpe_codec.encode(docs, path)
    assert sorted(encoded.columns) == ["doc_id", "text", "token_ids"]
    ids = {r["doc_id"]: r["token_ids"] for r in encoded.collect()}
    for r in bpe_codec.round_trip(docs, path).collect():
        assert r["n_tokens"] == len(ids[r["doc_id"]])
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids[r["doc_id"]])).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
    assert bpe_codec.encode(docs.limit(0), path).count() == bpe_codec.round_trip(docs.limit(0), path).count() == 0
    assert bpe_codec.encode(docs, path, keep=["doc_id"]).columns == ["doc_id", "token_ids"]
