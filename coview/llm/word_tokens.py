"""Token ids of whole texts by a word tokenizer, with every word encoded once."""

from __future__ import annotations

import re
from struct import pack

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER = "word_bpe_49k.json"
MOST_CACHED_WORDS = 500_000
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Letters of the above in UTF-8, then punctuation: the tokenizer encodes the two parts separately.
_PLAIN = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])*)([!-/:-@\[-`{-~]*)")


class _Words(dict):
    """Ids of words, as little-endian 32-bit numbers, computed when first asked for.

    Once half of the cache is full it becomes the older half, from which words
    still in use are taken over. Letters and punctuation are kept apart too, as
    they come in many combinations.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = tokenizer
        self.part = tokenizer.model.tokenize
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = {ord(c): level.pre_tokenize_str(c)[0][0] for c in LETTERS}

    def __missing__(self, word: bytes) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self._encoded(word)
        if len(self) >= MOST_CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found

    def _encoded(self, word: bytes) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and all(plain.groups()):
            return self[plain[1]] + self[plain[2]]
        if plain:
            # Such parts need none of the tokenizer's own clean-up and splitting, which takes most of its time.
            ids = [token.id for token in self.part(word.decode().translate(self.symbols))]
        else:
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of whole texts by a tokenizer that never joins words.

    White space always separates tokens of such a tokenizer, so a text's ids
    are the ids of its words in a row. Each word is encoded once and then looked
    up in a bounded cache. A null text has no ids.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.words = _Words(self.tokenizer)

    def __call__(self, text: str | None) -> np.ndarray:
        raw = (text or "").encode("utf-8", "replace")
        # The tokenizer lower-cases all but its special tokens.
        words = raw.split() if b"<|" in raw else raw.lower().split()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="<u4")

    def sentence_ends(self) -> np.ndarray:
        """Ids of the tokens that close a sentence."""
        found = [self.tokenizer.encode(f"a{mark}", add_special_tokens=False).ids[-1] for mark in ".!?"]
        return np.unique(found)
