"""Token ids of whole texts from a public word-level BPE file."""

from __future__ import annotations

import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
PLAIN = regex.compile(r"[!-~\xA1-\xAC\xAE-ɏ]+")


def byte_symbols() -> dict[int, str]:
    """Byte -> the printable character that stands for it in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Ids of a text under a vocabulary that drops white space.

    No token of such a vocabulary spans white space, so a text's ids are those
    of its words in a row and a word met before costs one dictionary lookup.
    Words of Latin letters, digits and signs go straight to the library's BPE
    model; all others (other scripts, control characters, the strings of
    special tokens) go through the library's whole pipeline.
    """

    def __init__(self, path: str, remembered: int = 250_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = byte_symbols()
        self.words = _Remembered(self._word, remembered)
        self.parts = _Remembered(self._part, remembered // 4)

    def id_bytes(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        if "<|" in word or "İ" in word or not PLAIN.fullmatch(word):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        lower = word.lower()
        if lower.isalpha():
            return self._part(lower)
        return b"".join(map(self.parts.__getitem__, WORD_PARTS.findall(lower)))

    def _part(self, part: str) -> bytes:
        shown = "".join(map(self.symbols.__getitem__, part.encode()))
        ids = [token.id for token in self.model.tokenize(shown)]
        return struct.pack(f"<{len(ids)}I", *ids)


class _Remembered(dict):
    """A function's results by argument, emptied when it holds too many."""

    def __init__(self, function, limit: int):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python process, with its memory kept from task to task."""
    return WordTokenizer(path)
