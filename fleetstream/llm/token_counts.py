"""Token counts by a transducer compiled from a tokenizer file.

A tokenizer that drops white space reads a text as a sequence of runs of
other characters, and no token crosses a run's end. That makes it a
deterministic transducer with one state between runs and one for every open
run; the transition that closes a run emits the run's number of tokens. That
number comes from an automaton compiled from the tokenizer's merges, whose
transitions on single symbols carry token counts; runs read before are looked up
in a table of bounded size.

A stretch of text maps any open run before it to a count and an open run
after it. Such maps compose associatively, so the maps of a long text's chunks
are computed independently and combined pairwise in a scan tree.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetstream.llm.token_automaton import TokenAutomaton

CHUNK_CHARS = 1 << 16
MAX_TRANSITIONS = 600_000
#: longer runs are counted again each time
MAX_KEPT_CHARS = 1000
#: characters str.split() takes for white space although Unicode doesn't
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
WHITE_SPACE = regex.compile(r"\p{White_Space}")


def is_unassigned(char: str) -> bool:
    """Whether Python's Unicode tables lack a character; the tokenizer's may know it."""
    return unicodedata.category(char) == "Cn"


class Transitions(dict):
    """Tokens emitted when a run is closed, by run.

    Runs that need the tokenizer's own normalisation, or hold text of one of its
    special tokens, are encoded by it."""

    def __init__(self, tokenizer: Tokenizer, automaton: TokenAutomaton, words: regex.Pattern, special: list[str]):
        super().__init__()
        self.tokenizer, self.automaton, self.words, self.special = tokenizer, automaton, words, special
        self.emitted: dict[str, int] = {}

    def encode(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, run: str) -> int:
        if len(self) + len(self.emitted) > MAX_TRANSITIONS:
            self.clear()
            self.emitted.clear()
        if "Σ" in run or not unicodedata.is_normalized("NFC", run) \
                or any(s in run for s in self.special) or not run.isascii() and any(map(is_unassigned, run)):
            n = self.encode(run)
        else:
            n = 0
            for word in self.words.findall(run.lower()):
                k = self.emitted.get(word)
                if k is None:
                    k = self.automaton.count(word)
                    if len(word) <= MAX_KEPT_CHARS:
                        self.emitted[word] = k
                n += k
        if len(run) <= MAX_KEPT_CHARS:
            self[run] = n
        return n


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the transducer's state: ``head`` closes the run
    open before it, ``tokens`` are emitted inside, ``tail`` stays open. A chunk
    without white space only lengthens the open run (``tokens`` is None)."""

    head: str
    tokens: int | None
    tail: str


class Transducer:
    """Counts tokens of whole texts as ``tokenizers`` does without added
    special tokens, for a tokenizer that lower-cases and splits at white space."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spec = json.loads(tokenizer.to_str())
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        automaton = TokenAutomaton(map(tuple, spec["model"]["merges"]), spec["model"]["end_of_word_suffix"])
        self.emit = Transitions(tokenizer, automaton, regex.compile(split["pattern"]["Regex"]),
                                [t["content"] for t in spec["added_tokens"]])

    def runs(self, text: str) -> list[str]:
        if any(s in text for s in SEPARATORS):
            return [r for r in WHITE_SPACE.split(text) if r]
        return text.split()

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = WHITE_SPACE.search(chunk)
        if not first:
            return ChunkMap(chunk, None, "")
        runs = self.runs(chunk)
        head = runs.pop(0) if first.start() else ""
        tail = runs.pop() if runs and not WHITE_SPACE.match(chunk[-1]) else ""
        return ChunkMap(head, sum(map(self.emit.__getitem__, runs)), tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tokens is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tokens is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        joined = a.tail + b.head
        return ChunkMap(a.head, a.tokens + b.tokens + (self.emit[joined] if joined else 0), b.tail)

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        if not text:
            return 0
        if len(text) <= chunk_chars:
            return sum(map(self.emit.__getitem__, self.runs(text)))
        maps = [self.chunk_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        whole = maps[0]
        return (whole.tokens or 0) + sum(self.emit[r] for r in (whole.head, whole.tail) if r)


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """One compiled transducer per worker process."""
    return Transducer(path)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text",
                      into: str = "n_tokens") -> DataFrame:
    """Add column ``into``: the number of tokens of each whole text.

    A null or empty text has 0 tokens; equal texts have equal counts; an empty
    table stays empty. A column already named ``into`` is replaced, all others
    are kept."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        t = transducer(tokenizer_path)
        return pd.Series([t.count(x) for x in texts], dtype="int64")

    return docs.withColumn(into, count(F.col(text)))
