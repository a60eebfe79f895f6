"""Token ids from a vocabulary of the ``tokenizers`` library that drops white space.

Where white space is dropped, no token reaches across a space or line break, so
a text's ids are those of its space-separated pieces, one after the other.
"""

from __future__ import annotations

import re
from functools import lru_cache
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerline.llm.memo import PieceMemo


_MARK = re.compile(r"([.,]) (?<=[^\W_]. )")  # stands alone, so what is before it can be one of few words


class _Letters(dict):
    """What the tokenizer makes of each letter before it looks for tokens; of others, and of letters that can join, a blank."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter = self.tokenizer.normalizer.normalize_str(chr(code))
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter) if code < 0x300 and letter.isalpha() else []
        self[code] = found[0][0] if len(found) == 1 else " "
        return self[code]


class WordTokens:
    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.memo = PieceMemo(self._split, self._encode_pieces)
        # If letters are folded and punctuation stands alone, plain words go to the model directly.
        folded = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("AzÉ.")
        cut = self.tokenizer.pre_tokenizer is not None and self.tokenizer.pre_tokenizer.pre_tokenize_str("az.")
        self.plain_words = folded == "azé." and [piece for piece, _ in cut or []] == ["az", "."]
        self.letters = _Letters(self.tokenizer)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit token ids of every text, without special tokens."""
        return self.memo.encode_texts(texts)

    def _split(self, texts: list[str]) -> pa.LargeListArray:
        return pc.split_pattern(pa.array(map(self._spaced, texts), pa.large_string()), " ").cast(pa.large_list(pa.large_string()))

    def _spaced(self, text: str) -> str:
        """The text with a space wherever it can be cut."""
        text = text.replace("\n", " ")
        if self.plain_words:
            if "\u03a3" not in text:  # how a capital sigma is folded depends on its neighbours
                text = text.lower()
            text = _MARK.sub(r" \1 ", text)
        return text

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        ids, others, tokenize, letters = [b""] * len(pieces), [], self.tokenizer.model.tokenize, self.letters
        for i, piece in enumerate(pieces):
            word = piece.translate(letters) if self.plain_words else " "
            if " " in word:
                others.append(i)
            elif word:
                ids[i] = self._pack([t.id for t in tokenize(word)])
        for at in range(0, len(others), 4096):
            some = others[at : at + 4096]
            found: list[list[int]] = [[] for _ in some]
            encoding = self.tokenizer.encode([pieces[i] for i in some], is_pretokenized=True, add_special_tokens=False)
            for word_index, token in zip(encoding.word_ids, encoding.ids):
                found[word_index].append(token)
            for i, tokens in zip(some, found):
                ids[i] = self._pack(tokens)
        return ids

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_tokens(tokenizer_path: str) -> WordTokens:
    """The vocabulary at a path, loaded once per worker process."""
    return WordTokens(tokenizer_path)
