"""Exact token ids of texts, word by word, with a bounded memory of words.

Corpora repeat words: a text is cut at white space and only words that the
worker has not met are tokenised.  That is exact for a vocabulary that drops
white space and for characters whose case, composition and class do not
depend on neighbours or on Unicode versions; other texts are cut by the
library's own normaliser and pre-tokeniser.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache
from struct import pack

import numpy as np
import regex
from tokenizers import Tokenizer

from bizspark.llm.common import load_tokenizer

#: Letters up to Latin Extended-B, general punctuation and currency signs,
#: without the control characters that separate words for Python alone.
PLAIN = "\\x00-\\x1b\\x20-\\u024f\\u2010-\\u2027\\u2030-\\u205e\\u20a0-\\u20bf"
_OTHER = regex.compile(f"[^{PLAIN}]")
#: How the vocabulary cuts words into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Words a Python worker remembers before it starts afresh; results do not depend on it.
REMEMBERED = 600_000


class WordCodes:
    """Encodes texts to little-endian 32-bit ids.

    ``encode_words`` gives the ids of pre-tokens."""

    def __init__(self, tokenizer: Tokenizer,
                 encode_words: Callable[[Iterable[str]], Iterable[list[int]]]) -> None:
        self.tokenizer, self.encode_words = tokenizer, encode_words
        self.known: dict[str, bytes] = {}
        specials = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.specials = {s: np.array([i], "<i4").tobytes() for s, i in specials.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")" if specials else "(?!)")

    def _learn(self, words: Iterable[str]) -> None:
        cut, new = {}, set()
        for word in words:
            if word.isalpha():  # a single pre-token
                new.add(word)
            else:
                cut[word] = PRE_TOKEN.findall(word)
                new.update(p for p in cut[word] if p not in self.known)
        new = list(new)
        for piece, ids in zip(new, self.encode_words(new)):
            self.known[piece] = pack(f"<{len(ids)}i", *ids)
        for word, pieces in cut.items():
            self.known[word] = b"".join([self.known[p] for p in pieces])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        out = []
        for k, part in enumerate(self.special.split(text) if self.special.search(text) else [text]):
            if k % 2:
                out.append(self.specials[part])
                continue
            if part.isascii() and not regex.search("[\\x1c-\\x1f]", part) or not _OTHER.search(part):
                words = part.lower().split()
            else:
                part = self.tokenizer.normalizer.normalize_str(part)
                words = [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
            unknown = set(words).difference(self.known)
            if unknown:
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                    unknown = set(words)
                self._learn(unknown)
            out.append(b"".join(map(self.known.__getitem__, words)))
        return b"".join(out)


@lru_cache(maxsize=1)
def shared_codes(vocabulary: str, encoder: Callable[[str], Callable]) -> WordCodes:
    """The codes of a vocabulary file's content.  Tasks that a Python worker
    runs in turn share them, so that each word is tokenised about once."""
    return WordCodes(load_tokenizer(vocabulary), encoder(vocabulary))
