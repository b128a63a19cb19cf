"""Token ids of whole texts, from a tokenizer whose tokens never cross white space."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

WORDS_KEPT = 400_000


class WordEncoder(dict):
    """Ids (little-endian unsigned 32-bit) of words, computed once while they stay in use.

    Texts repeat most of their words, so looking a word up saves most of the
    tokenizer's work.  Of the words seen, the latest 400,000 to 800,000 are kept.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= WORDS_KEPT:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,")
        if stem.isalpha() and len(stem) < len(word):  # plain letters, then a full stop or comma
            return self[stem] + self[word[len(stem):]]
        if stem.isalpha():
            ids = [token.id for token in self.tokenizer.model.tokenize(word.lower().decode())]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, equal to what the tokenizer gives for it in one piece."""
        return b"".join(map(self.__getitem__, (text or "").encode().split()))
