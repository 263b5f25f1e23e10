"""A bidirectional FM-index over a set of words, searched with one error.

The words are joined by a delimiter that sorts before every letter. A pattern's
occurrences are an interval of suffix ranks, in the joined words and in the
joined reversed words; a letter added on either side narrows both intervals.
All queries of a set advance together, one letter at a time, in numpy.
"""

from __future__ import annotations

import numpy as np


def _suffix_ranks(text: np.ndarray, n_symbols: int) -> np.ndarray:
    """Start positions of all suffixes in order. A suffix ends at its first
    delimiter (0); equal ones stay in the order of the text."""
    n = len(text)
    bits = max(int(n_symbols - 1).bit_length(), 1)
    width = 62 // bits
    padded = np.concatenate([text, np.zeros(width, text.dtype)])
    key, inside = np.zeros(n, np.int64), np.ones(n, bool)
    for i in range(width):
        at = padded[i:i + n]
        key = (key << bits) | np.where(inside, at, 0)
        inside &= at != 0
    delimiters = np.flatnonzero(text == 0)
    left = delimiters[np.searchsorted(delimiters, np.arange(n))] - np.arange(n)  # letters before the delimiter
    longest = int(left.max())
    while width <= longest:
        rank = np.unique(key, return_inverse=True)[1]
        more = np.flatnonzero(left >= width)
        key = rank * np.int64(n + 1)
        key[more] += rank[more + width] + 1
        width *= 2
    return np.argsort(key, kind="stable")


class _Half:
    """The FM-index of words joined in sorted order."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        order = _suffix_ranks(text, n_symbols)
        before = text[order - 1]
        counts = np.bincount(text, minlength=n_symbols)
        #: rank of the first suffix that begins with each symbol
        self.first = np.cumsum(counts) - counts
        #: how often each symbol precedes the suffixes below a rank
        self.seen = np.zeros((len(text) + 1, n_symbols), np.int32)
        self.seen[np.arange(1, len(text) + 1), before] = 1
        self.seen[np.flatnonzero(order == 0) + 1] = 0  # nothing precedes the first delimiter
        np.cumsum(self.seen, axis=0, out=self.seen)


def _joined(words: list[str]) -> np.ndarray:
    return np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)


class WordIndex:
    """Index of distinct, non-empty words. ``words`` lists them in code point order;
    results name words by their place in it."""

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        mirrored = sorted((w[::-1], i) for i, w in enumerate(self.words))
        self._place = np.array([i for _, i in mirrored], np.int64)
        letters, text = np.unique(_joined(self.words), return_inverse=True)
        self._text = text.astype(np.int64)
        self._forward = _Half(self._text, len(letters))
        back = np.searchsorted(letters, _joined([w for w, _ in mirrored])).astype(np.int64)
        self._backward = _Half(back, len(letters))
        self._start = np.flatnonzero(self._text == 0)[:-1] + 1

    def _match_start(self, query: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals in the reversed words of each query's first ``half`` letters
        after a delimiter, matched from the last of them leftwards."""
        f = self._forward
        low, back, size = (np.empty(len(query), np.int64) for _ in range(3))
        total = np.bincount(self._text, minlength=len(f.first))
        at = self._start[query] + half - 1
        letter = self._text[at]
        low[:] = back[:] = f.first[letter]
        size[:] = total[letter]
        todo = np.arange(len(query))
        while len(todo):
            at[todo] -= 1
            letter = self._text[at[todo]]
            begin = f.seen[low[todo]]
            found = f.seen[low[todo] + size[todo]] - begin
            row = np.arange(len(todo))
            smaller = np.cumsum(found, axis=1)[row, letter] - found[row, letter]
            low[todo] = f.first[letter] + begin[row, letter]
            back[todo] += smaller
            size[todo] = found[row, letter]
            todo = todo[letter != 0]
        return back, size

    def one_error(self, query: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word): all words that begin with the query's first ``half``
        letters and differ from it by one inserted, deleted or replaced letter.
        Queries are places of indexed words; every pair comes once."""
        b = self._backward
        low, size = self._match_start(query, half)
        at, who = self._start[query] + half, query
        branches = []
        while len(who):
            letter = self._text[at]
            begin = b.seen[low]
            found = b.seen[low + size] - begin
            row, other = np.nonzero(found)
            new = (other != 0) & (other != letter[row])
            row, other = row[new], other[new]
            new_low, new_size = b.first[other] + begin[row, other], found[row, other].astype(np.int64)
            branches.append((who[row], at[row], new_low, new_size))  # an inserted letter
            swap = letter[row] != 0
            branches.append((who[row][swap], at[row][swap] + 1, new_low[swap], new_size[swap]))
            going = np.flatnonzero(letter != 0)
            who, at, letter = who[going], at[going] + 1, letter[going]
            gone = self._text[at] != letter  # of equal letters in a row the last one is deleted
            branches.append((who[gone], at[gone], low[going][gone], size[going][gone]))
            low = b.first[letter] + begin[going, letter]
            size = found[going, letter].astype(np.int64)
        return self._match_rest(*(np.concatenate(part) for part in zip(*branches)))

    def _match_rest(self, who: np.ndarray, at: np.ndarray, low: np.ndarray,
                    size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the queries letter by letter to their ends."""
        b = self._backward
        queries, found = [], []
        while len(who):
            letter = self._text[at]
            begin = b.first[letter] + b.seen[low, letter]
            size = b.first[letter] + b.seen[low + size, letter] - begin
            ended = (size > 0) & (letter == 0)
            queries.append(who[ended])
            found.append(self._place[begin[ended]])
            left = (size > 0) & (letter != 0)
            who, at, low, size = who[left], at[left] + 1, begin[left], size[left]
        if not queries:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate(queries), np.concatenate(found)
