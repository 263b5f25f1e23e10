"""The token automaton against the tokenizer whose merges it is compiled from."""

from __future__ import annotations

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from fleetstream.llm import token_automaton, token_counts


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def automaton(path):
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    return token_automaton.TokenAutomaton(map(tuple, model["merges"]), model["end_of_word_suffix"])


def made_up_words(n: int) -> list[str]:
    rnd = random.Random(5)
    letters, parts = "abcdefghijklmnopqrstuvwxyzéßøжд中", ["ing", "the", "er", "tion", "an", "st", "ation", "s", "e"]
    return ["".join(rnd.choices(letters if k % 2 else parts, k=rnd.randint(1, 12))) for k in range(n)]


def test_words_have_as_many_tokens_as_the_library_gives(automaton, path):
    library = Tokenizer.from_file(path)
    words = [*made_up_words(4000), "a", "!!!", "…—…", "a" * 5000, "ab" * 3000]
    assert [automaton.count(w) for w in words] == [
        len(library.encode(w, add_special_tokens=False)) for w in words]
    assert automaton.count("") == 0


def test_transitions_carry_the_counts(automaton):
    automaton.forget()
    assert automaton.count("the") == 1
    state, emitted = automaton.start, []
    for symbol in ["t", "h", automaton.last[ord("e")]]:
        n, state = state.moves[symbol]
        emitted.append(n)
    assert emitted == [1, 0, 0]


def test_forgotten_states_are_compiled_again(automaton, monkeypatch):
    words = made_up_words(300)
    expected = [automaton.count(w) for w in words]
    monkeypatch.setattr(token_automaton, "MAX_STATES", 20)
    assert [automaton.count(w) for w in words] == expected
    assert len(automaton.states) < 200


def test_whole_texts_in_chunks_of_any_size(path):
    library = Tokenizer.from_file(path)
    transducer = token_counts.Transducer(path)
    words = made_up_words(200)
    # made up for the test: odd white space, digits, a special token, unassigned and composed characters
    text = " ".join(words) + " It's 42\x1c<|endoftext|> ͸x é ΣΑΣ  " + "y" * 3000
    expected = len(library.encode(text, add_special_tokens=False))
    assert {transducer.count(text, size) for size in (3, 17, 1000, 1 << 16)} == {expected}
