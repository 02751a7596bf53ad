"""Token ids of many texts, each distinct word being tokenized once."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from logsift.llm.transducer import byte_letters

#: Letters, digits and signs up to U+024F: lower-casing and normalization change them one by one.
#: Only İ is left out, as it becomes an i and a dot that is no letter.
_PLAIN = re.compile("[!-~¡-įı-ɏ]+")
#: How the tokenizer cuts up a word: endings after an apostrophe, runs of letters, single digits, runs of signs.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _parts(word: str) -> list[str] | None:
    """The lower-cased parts of a word, or None if only the tokenizer itself can tell."""
    if not (word.isascii() and word.isprintable() or _PLAIN.fullmatch(word)) or "<|" in word:
        return None
    stem = word if word.isalpha() else word[:-1]
    if stem.isalpha():
        # By far most words are letters, perhaps with one sign after them.
        return [stem.lower(), word[-1]] if len(stem) < len(word) else [stem.lower()]
    return _PARTS.findall(word.lower())


class _MergedParts(dict[str, bytes]):
    """Ids of parts that are lower-cased and split already, so that only the merges remain."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model = tokenizer.model
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self._letters = "".join(letters[byte] for byte in range(256))

    def __missing__(self, part: str) -> bytes:
        spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
        ids = self[part] = np.array([token.id for token in self._model.tokenize(spelled)], "<u4").tobytes()
        return ids


class _WordIds(dict[str, bytes]):
    """Ids of words as the tokenizer gives them. Counts the characters that it remembers."""

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merged = _MergedParts(self._tokenizer)
        self.chars = 0

    def __missing__(self, word: str) -> bytes:
        parts = _parts(word)
        if parts is None:
            ids = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            ids = self._merged[parts[0]] if len(parts) == 1 else b"".join([self._merged[p] for p in parts])
        self[word] = ids
        self.chars += len(word)
        return ids


class WordIds:
    """Ids as the tokenizer gives them for whole texts, from a bounded memory of words.

    For tokenizers that lower-case text and drop white space, so that no token
    depends on more than one word.
    """

    def __init__(self, tokenizer_file: str, max_chars: int = 8_000_000) -> None:
        self._file, self._max_chars = tokenizer_file, max_chars
        self._words = _WordIds(tokenizer_file)

    def ids(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; none for a null text."""
        if self._words.chars > self._max_chars:
            self._words = _WordIds(self._file)
        look_up = self._words.__getitem__
        return [b"".join(map(look_up, (t or "").replace("\n", " ").split(" "))) for t in texts]


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The one memory of words of this Python process, which serves task after task."""
    return WordIds(tokenizer_file)
