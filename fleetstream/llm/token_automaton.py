"""A deterministic transducer that counts a word's byte-pair tokens.

Byte-pair encoding replays a list of merges over a whole word. The same count
comes from one pass over the word's symbols: a sequence of tokens is the
encoding of its text exactly when every two neighbours are the encoding of
theirs. So the last token of each prefix follows from the last tokens of
shorter prefixes, and only those prefixes matter after which a token that is
still open may have begun. What is known about them is the state. There are
finitely many states; they and their transitions are compiled when a word first
needs them.
"""

from __future__ import annotations

from collections.abc import Iterable

#: compiled states kept at a time
MAX_STATES = 1 << 17
#: neighbours whose encoding is remembered at a time
MAX_PAIRS = 1 << 19
#: moves a symbol that ends a word beyond all symbols that don't
END = 0x1000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself where it prints, else the next one from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in prints else next(others)) for b in range(256)]


class State:
    """``open`` holds, for each prefix after which an open token may have begun, the
    open token's symbols so far, the prefix's last token and how many tokens fewer
    than the whole text read it has. ``moves`` maps a symbol to the tokens it adds
    (none or fewer when it merges with earlier ones) and the next state."""

    __slots__ = ("open", "moves")

    def __init__(self, open_: tuple[tuple[str, str, int], ...]):
        self.open = open_
        self.moves: dict[str, tuple[int, State]] = {}


class TokenAutomaton:
    """Compiled from the merges of a byte-level vocabulary whose tokens carry
    ``end_mark`` where they end a word."""

    def __init__(self, merges: Iterable[tuple[str, str]], end_mark: str):
        def symbols(token: str) -> str:
            if not token.endswith(end_mark):
                return token
            token = token.removesuffix(end_mark)
            return token[:-1] + chr(ord(token[-1]) + END)

        self.ranks = {(symbols(a), symbols(b)): k for k, (a, b) in enumerate(merges)}
        self.tokens = {a + b for a, b in self.ranks}
        self.beginnings = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.inner = byte_symbols()
        self.last = [chr(ord(c) + END) for c in self.inner]
        self.stays: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.start = State((("", "", 0),))
        self.states = {self.start.open: self.start}
        if len(self.stays) > MAX_PAIRS:
            self.stays.clear()

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text, by replaying the merges."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: str, token: str) -> bool:
        """Whether both stay as they are when encoded together; ``before`` is empty at a word's start."""
        pair = before, token
        if pair not in self.stays:
            self.stays[pair] = pair not in self.ranks and self.merged(before + token) == [t for t in pair if t]
        return self.stays[pair]

    def compiled(self, state: State, symbol: str) -> tuple[int, State]:
        """The transition of ``symbol`` from ``state``, added to the automaton."""
        emitted, token = next(
            (1 - fewer, begun + symbol) for begun, before, fewer in state.open
            if (not begun or begun + symbol in self.tokens) and self.may_follow(before, begun + symbol))
        still_open = tuple((begun + symbol, before, fewer + emitted) for begun, before, fewer in state.open
                           if begun + symbol in self.beginnings)
        key = (*still_open, ("", token, 0))
        move = state.moves[symbol] = emitted, self.states.setdefault(key, State(key))
        return move

    def count(self, word: str) -> int:
        """Number of tokens of one word; an empty word has none."""
        if len(self.states) > MAX_STATES:
            self.forget()
        data = word.encode()
        state, total = self.start, 0
        for symbol in [*map(self.inner.__getitem__, data[:-1]), *map(self.last.__getitem__, data[-1:])]:
            emitted, state = state.moves.get(symbol) or self.compiled(state, symbol)
            total += emitted
        return total
