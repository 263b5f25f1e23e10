"""Secret scanning: known forms of credentials, and a token-efficiency test.

A BPE vocabulary packs ordinary text into few tokens. A random string takes
almost one token for every two characters, so a long unbroken string with few
characters per token is taken for a secret, unless it is a known form of digest or
identifier.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.bpe_codec import WORDS

#: the kinds in the order in which spans of one start are listed
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: only whole runs of 24 and more digits count
LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
MIN_SECRET, MIN_ACCESS = 6, 20
#: unbroken strings that are tested for randomness: with a digit, or a capital after a small letter
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*(?:[0-9]|(?<=[a-z])[A-Z]))[A-Za-z0-9+/_=-]{20,}")
MAX_CHARS_PER_TOKEN = 2.0
#: forms that are random by nature and no secret: MD5, SHA-1, SHA-224 to SHA-512, UUID, and plain numbers
PUBLIC = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a file of ranks, once per worker process."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def is_random(text: str, bpe: tiktoken.Encoding) -> bool:
    """Whether an unbroken string has few characters per token and isn't public by its form."""
    return not PUBLIC.fullmatch(text) and len(text) / len(bpe.encode_ordinary(text)) < MAX_CHARS_PER_TOKEN


def find(text: str | None, bpe: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """Spans (start, index of the kind, end) in code points, in order. Spans of
    kind ``random`` don't overlap spans of the other kinds."""
    if not text:
        return []
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_SECRET]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    known = sorted((a, b) for a, _, b in spans)
    at, covered = 0, 0  # known spans that begin before the candidate ends, and how far they reach
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][1])
            at += 1
        if covered <= m.start() and is_random(m[0], bpe):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def with_secrets(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of ``kind, start, end`` for each whole text, in
    code points with the end exclusive, ordered by start and then kind.

    Null and empty texts have none. A column named ``secrets`` is replaced, all
    others are kept."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        bpe = vocabulary(ranks_path)
        return pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find(t, bpe)] for t in texts],
                         dtype=object)

    return docs.withColumn("secrets", scan(F.col(text)))
