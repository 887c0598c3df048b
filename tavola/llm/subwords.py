"""Subword ids of whole texts, by the ``tokenizers`` library's public vocabulary files.

The vocabulary of ``word_bpe_49k.json`` lower-cases, drops white space and never joins
pieces across it, so each stretch between white space has its own ids. Those are kept per
stretch in a cache of bounded size, which spares most of the work on ordinary text.
"""

from __future__ import annotations

import functools
import os
import string
import unicodedata

import numpy as np
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
# The cache is emptied at this many stretches (about 200 bytes each).
CACHED = 500_000
_MARKS = "".join(set(string.punctuation) - {"'"}).encode()


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> str:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(256))


class SubwordEncoder(dict):
    """Maps a text to its ids as little-endian numbers of ``dtype``; itself the cache."""

    def __init__(self, path: str, dtype: str = "<u4"):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._pieces = self._tokenizer.model
        self._letters = {byte: letter for byte, letter in enumerate(_byte_letters())}
        self._dtype = dtype

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if "<|" in text:  # may name a special token, which is matched before lower-casing
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").lower().split()))

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self._dtype).tobytes()

    def _word(self, word: str) -> bytes:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
        return np.array([piece.id for piece in self._pieces.tokenize(letters)], self._dtype).tobytes()

    def __missing__(self, stretch: bytes) -> bytes:
        word = stretch.decode()
        stem = stretch.rstrip(_MARKS)
        if word.isalpha() and (word.isascii() or word == unicodedata.normalize("NFC", word).lower()):
            ids = self._word(word)
        elif stem and len(stem) < len(stretch) and stem.decode().isalpha():
            ids = self[stem] + self[stretch[len(stem):]]
        else:
            ids = self._whole(word)
        if len(self) >= CACHED:
            self.clear()
        self[stretch] = ids
        return ids


@functools.lru_cache(maxsize=2)
def encoder(path: str, dtype: str = "<u4") -> SubwordEncoder:
    """This process's encoder for the file, so that tasks of one worker share its cache."""
    return SubwordEncoder(path, dtype)
