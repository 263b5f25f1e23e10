"""Hostile texts of about a megabyte, made up for the test, must not take time that grows with their square."""

import os
import time

import pytest

from fleetstream.llm import html_text, personal_data, secret_scan

SIZE = 1_000_000


@pytest.mark.parametrize("piece", ["<a ", "<a '", "<a '>' ", "<!", "<p class=\"a>x", "<b>", "</b>", "<b></i>", "<li>", "<body>", "<hr>", "<"])
def test_pages_of_one_repeated_piece(piece):
    began = time.monotonic()
    html_text.parse("<i>" * 1000 + piece * (SIZE // len(piece)))
    assert time.monotonic() - began < 30


def test_broken_tags_leave_no_markup():
    def text(source):
        return "".join(t for _, _, t in html_text.parse(source).runs)

    assert text('<p class="a>Hello') == "Hello"
    assert text("<a title='>'>x</a> 1 < 2 <b") == "x 1 < 2 <b"
    assert text("<!-- <p> --><i a=\"'\">y<!doctype html>") == "y"


def test_thousands_of_secrets():
    bpe = secret_scan.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    line = "password=abcdef12 q8Zr1Lk0Vt7Xw3Ny5Bp2 QzXvKjWqPfGhYbNmTrLc \n"
    began = time.monotonic()
    spans = secret_scan.find(line * (SIZE // len(line)), bpe)
    assert time.monotonic() - began < 30
    assert len(spans) == 3 * (SIZE // len(line))


def test_thousands_of_addresses(spark):
    n = 30_000
    docs = spark.createDataFrame([(1, "me@example.org, 10.0.0.1 " * n), (2, "a@b.c")], "doc_id int, text string")
    began = time.monotonic()
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert time.monotonic() - began < 90
    assert [(s.start, s.end, s.kind) for s in spans[1][-2:]] == [
        (25 * (n - 1), 25 * (n - 1) + 14, "email"), (25 * (n - 1) + 16, 25 * n - 1, "ip")]
    assert len(spans[1]) == 2 * n and len(spans[2]) == 1
