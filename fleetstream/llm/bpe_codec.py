"""Encoding and decoding with a byte-level BPE tokenizer.

A long text is encoded as a tree: its stretches are encoded independently and
in parallel, then joined pairwise. Around each join a window of both sides'
last and first tokens is encoded again; it grows until it begins as the left
side does and ends as the right side does, and only then replaces the tokens
it covers. So the ids equal those of encoding the text in one piece, while no
single call has to hold or merge all of a very long text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: longest stretch that is encoded in one piece
LEAF_CHARS = 1 << 15
#: tokens on either side of a join that are encoded again at first
WINDOW_TOKENS = 16
#: consecutive tokens in which the window and each side must agree
AGREE_TOKENS = 4
#: texts whose ids are returned together
ROWS_AT_ONCE = 256
#: how byte-level BPE splits a text into words
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in a vocabulary file: printable
    characters for themselves, the others for characters from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Gives the ids and texts that ``tokenizers`` gives for a byte-level BPE
    file, without added special tokens; special strings in a text count as such."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items()
                 if word not in self.special}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = {i: word for word, i in ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        self.listed = {i: str(i) for i in self.bytes}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pool = ThreadPoolExecutor(2)

    def _text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))

    def _join(self, sides: list[list[int]]) -> list[int]:
        if len(sides) == 1:
            return sides[0]
        left, right = sides
        n = WINDOW_TOKENS
        while True:
            i, j = max(len(left) - n, 0), min(n, len(right))
            # one character may span tokens: begin and end the window between characters
            while i and self.bytes[left[i]][0] & 0xC0 == 0x80:
                i -= 1
            while j < len(right) and self.bytes[right[j]][0] & 0xC0 == 0x80:
                j += 1
            window = self.bpe.encode_ordinary(self._text(left[i:] + right[:j]).decode())
            begins = i == 0 or window[:AGREE_TOKENS] == left[i:i + AGREE_TOKENS]
            ends = j == len(right) or window[-AGREE_TOKENS:] == right[j - AGREE_TOKENS:j]
            if begins and ends:
                return left[:i] + window + right[j:]
            n *= 2

    def _ordinary(self, text: str) -> list[int]:
        if len(text) <= LEAF_CHARS:
            return self.bpe.encode_ordinary(text)
        parts = list(self.pool.map(self.bpe.encode_ordinary,
                                   [text[k:k + LEAF_CHARS] for k in range(0, len(text), LEAF_CHARS)]))
        while len(parts) > 1:
            parts = list(self.pool.map(self._join, [parts[k:k + 2] for k in range(0, len(parts), 2)]))
        return parts[0]

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        if not any(s in text for s in self.special):
            return self._ordinary(text)
        ids: list[int] = []
        for part in self.cut.split(text):
            ids += [self.special[part]] if part in self.special else self._ordinary(part)
        return ids

    def decode(self, ids: list[int] | None) -> str:
        """Bytes that are no UTF-8 become replacement characters."""
        return self._text(ids).decode("utf-8", "replace") if ids is not None else ""


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per worker process."""
    return Codec(path)


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int): the ids of each whole text. A null or
    empty text gives an empty array, an empty table none.

    A column named ``token_ids`` is replaced. All others are kept, or only those that ``keep`` names. Texts
    are sent and ids returned a few rows at a time, so a task holds little of either."""
    kept = [c for c in (docs.columns if keep is None else keep) if c != "token_ids"]
    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def add_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [np.asarray(codec(tokenizer_path).encode(t.as_py()), np.int32) for t in part.column(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(ids, pa.list_(pa.int32()))], [*kept, "token_ids"])

    return docs.select(*kept, F.col(text).alias("_text")).mapInArrow(add_ids, schema)


def decode(docs: DataFrame, tokenizer_path: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the text of an array of ids, special tokens included. A
    null array gives an empty text."""

    @F.pandas_udf("string")
    def texts(ids: pd.Series) -> pd.Series:
        return pd.Series([codec(tokenizer_path).decode(None if i is None else list(i)) for i in ids], dtype=object)

    return docs.withColumn("decoded", texts(F.col(token_ids)))


def round_trip(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Encode each whole text, decode the ids again, and add ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256``
    (of the decoded text in UTF-8).

    A null or empty text has no ids and decodes to the empty text. Columns of
    these names are replaced, all others are kept."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        c, rows = codec(tokenizer_path), []
        for t in texts:
            ids = c.encode(t)
            rows.append((len(ids), hashlib.sha256(",".join(map(c.listed.__getitem__, ids)).encode()).hexdigest(),
                         hashlib.sha256(c.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = "_round_trip"
    return (docs.withColumn(found, digest(F.col(text)))
            .withColumns({c: F.col(f"{found}.{c}") for c in ("n_tokens", "ids_sha256", "decoded_sha256")})
            .drop(found))
