from __future__ import annotations

import numpy as np

from ledgerline.llm.byte_bpe import ByteBpe
from ledgerline.llm.queries import BYTE_BPE_PATTERN, vocabulary
from ledgerline.llm.word_tokens import WordTokens


class Lookups(dict):
    """Counts how often a piece is looked up."""

    n = 0

    def get(self, *key):
        self.n += 1
        return super().get(*key)

    def __getitem__(self, key):
        self.n += 1
        return super().__getitem__(key)


def test_repeated_words_are_looked_up_once():
    tokens = WordTokens(vocabulary("word_bpe_49k.json"))
    tokens.memo.known = known = Lookups()
    one, many, none, empty = tokens.encode(["time", "time " * 500, None, ""])
    assert many == one * 500 and none == empty == b"" and known.n <= 4
    assert tokens.encode([None, ""]) == [b"", b""] and tokens.encode([]) == []


def test_words_before_punctuation_are_remembered_without_it():
    bpe = ByteBpe(vocabulary("byte_bpe_multi_50k.tiktoken"), BYTE_BPE_PATTERN)
    assert bpe.encode([None, ""]) == [b"", b""]
    text = "well, well. well!"
    assert bpe.decode(np.frombuffer(bpe.encode([text])[0], "<i4")) == text.encode()
    assert set(bpe.memo.known) == {"well", ",", " well", ".", "!"}


def test_pieces_have_the_ids_of_the_whole_text():
    bpe = ByteBpe(vocabulary("byte_bpe_multi_50k.tiktoken"), BYTE_BPE_PATTERN)
    # Made up for the test: every kind of neighbour that a piece can end at.
    texts = ["don't.'s a!.b é.a aé, x\u0301. a1.b2;c", "a  b \n c\n\n\nd\te .\u00a0,f", "I'll?'re :;a:b", "  ", "\u4f60\u597d.a,\u4f60"]
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids == b"".join(bpe.merge([m.encode() for m in bpe.matches(text)]))
