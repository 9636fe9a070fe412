"""Token ids of whole texts, by public tokenizer files.

Both encoders keep what they have encoded in bounded dictionaries, because words
repeat far more often than they are new.  Ids are little-endian unsigned 32-bit
integers in ``bytes``, the form in which token files are stored and hashed.
"""

from __future__ import annotations

import functools
import re
import struct
import unicodedata
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

KEPT = 500_000
LONGEST_KEPT = 64


class Remembered(dict):
    """``make(key)`` for every key, remembering the short keys used most recently.

    When half of ``KEPT`` keys are in use, they become the older generation; a key
    of that generation that is used again moves back, and the rest are forgotten.
    """

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
            if len(key) > LONGEST_KEPT:
                return value
        if len(self) >= KEPT // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Ids of the lower-casing word-level BPE vocabulary, as its own library gives them.

    The vocabulary never joins characters across white space, so a text is cut at
    white space, unseen stretches into words, and only unseen words reach the
    library's BPE model.
    """

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    # str.split() cuts at these four control characters, which the vocabulary does not see as white space.
    SEPARATORS = re.compile("[\x1c-\x1f]")

    def __init__(self, definition: str):
        self.model = Tokenizer.from_str(definition).model
        self.words = Remembered(self._word)
        self.stretches = Remembered(self._stretch)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        # Byte-level vocabularies write each byte as a visible character.
        self.visible = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}

    def _word(self, word: str) -> bytes:
        visible = word.encode("utf-8", "replace").decode("latin-1").translate(self.visible)
        return pack_ids([t.id for t in self.model.tokenize(visible)])

    def _stretch(self, stretch: str) -> bytes:
        plain = unicodedata.normalize("NFC", stretch).replace("Σ", "σ").lower()
        return b"".join(map(self.words.__getitem__, self.WORDS.findall(plain)))

    def encode(self, text: str) -> bytes:
        if self.SEPARATORS.search(text):
            return self._stretch(text)
        if text.isascii():
            text = text.lower()
        return b"".join(map(self.stretches.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process and vocabulary, so that tasks share what it remembers."""
    return WordTokenizer(definition)
