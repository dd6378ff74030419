"""Token ids of whole texts, with a cache of the words already encoded.

Pre-tokenizers cut a text before they look up merges, so the ids of a text are
the ids of its words one after another.  Natural text repeats its words, so a
worker encodes each distinct word once and joins the results; texts whose white
space could join two words (runs of blanks, tabs beside blanks) go through the
tokenizer whole.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 1_200_000


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def _byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies spell bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {**{b: chr(b) for b in plain}, **{b: chr(256 + i) for i, b in enumerate(others)}}


class _Words(dict):
    """Maps a word to the bytes of its ids; None marks a word that needs its neighbours."""

    def __init__(self, tokenizer: Tokenizer, prefix: str, needs_space: bool):
        super().__init__()
        self.tokenizer, self.needs_space = tokenizer, needs_space
        self.prefix = prefix if needs_space else ""
        self.letters, self.model, self.normalizer = _byte_letters(), tokenizer.model, tokenizer.normalizer
        self.lowers = bool(self.normalizer) and self.normalizer.normalize_str("Ab") == "ab"
        self.one_piece = self._letters_only("Wörter") == _encode(tokenizer, self.prefix + "Wörter")

    def _letters_only(self, word: str) -> bytes:
        """Letters alone are never cut before the merges, so the model can take them directly."""
        if self.normalizer and not (word.isascii() and word.islower()):
            word = self.normalizer.normalize_str(word)
            if not word.isalpha():  # some capitals become a letter and a mark
                return _encode(self.tokenizer, word)
        spelled = (self.prefix + word).encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if self.lowers and word.isascii() and not word.islower() and word.isalpha():
            ids = self[word.lower()]
        elif self.needs_space and (not word or word != word.strip()):
            ids = None
        elif word[-1:] in (".", ",") and word[-2:-1].lower().isalpha():
            ids = self[word[:-1]]
            ids = ids and ids + _encode(self.tokenizer, word[-1])
        elif self.one_piece and word.isalpha():
            ids = self._letters_only(word)
        else:
            ids = _encode(self.tokenizer, self.prefix + word)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        both, first = _encode(self.tokenizer, "a b"), _encode(self.tokenizer, "a")
        self.drops_space = both == first + _encode(self.tokenizer, "b")
        self.keeps_space = not self.drops_space and both == first + _encode(self.tokenizer, " b")
        self.heads = _Words(self.tokenizer, "", self.keeps_space)
        self.words = _Words(self.tokenizer, " ", True) if self.keeps_space else self.heads
        self.newline = _encode(self.tokenizer, "\n")

    def __call__(self, text: str | None) -> bytes:
        """The ids of ``text``; a null text has none."""
        if not text:
            return b""
        if len(self.words) + len(self.heads) > MAX_CACHED_WORDS:
            self.words.clear()
            self.heads.clear()
        if self.drops_space:
            return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))
        if self.keeps_space:
            try:
                return self.newline.join(map(self._line, text.split("\n")))
            except TypeError:  # a word marked None
                pass
        return _encode(self.tokenizer, text)

    def _line(self, line: str) -> bytes:
        head, *rest = line.split(" ")
        return b"".join([self.heads[head], *map(self.words.__getitem__, rest)])


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder, and one word cache, per worker process and tokenizer."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
