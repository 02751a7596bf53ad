"""Token ids of whole texts for byte-level tokenizers, each distinct word being tokenized once."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from string import punctuation

from tokenizers import Tokenizer

from logsift.llm.transducer import byte_letters

#: A space or line end between other white space, or before white space at the end: what stands around decides how it is cut.
_INNER_SPACE = re.compile(r"[ \n](?<=\s[ \n])(?=\s|\Z)")
#: Characters that only some tables count as white space.
_ODD = "\x1c\x1d\x1e\x1f\u180e"
#: Letters up to U+024F, on whose classes all Unicode versions agree.
_LATIN = re.compile("[A-Za-z¡-ɏ]+")


class _Words(dict[str, bytes]):
    """Ids of words with the space before them, or with a line end instead. Counts the characters that it remembers."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer, self._model = tokenizer, tokenizer.model
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self._letters = "".join(letters[byte] for byte in range(256))
        self._signs: dict[str, bytes] = {}
        self.chars = 0

    def _merged(self, part: str) -> bytes:
        """Ids of a part that the tokenizer cuts no further before it merges letters."""
        if part[1:].isalpha() and part.isascii():
            spelled = self._letters[ord(part[0])] + part[1:]
        else:
            spelled = part.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._model.tokenize(spelled)]).tobytes()

    def _sign(self, part: str) -> bytes:
        """Ids of signs behind a word, or of a line end."""
        ids = self._signs.get(part)
        if ids is None:
            ids = self._signs[part] = self._merged(part)
            self.chars += len(part)
        return ids

    def __missing__(self, word: str) -> bytes:
        line_end = word[:1] == "\n"
        head = word.rstrip(punctuation)
        stem = head[1:] if line_end else head
        if stem.isalpha() and (stem.isascii() or _LATIN.fullmatch(stem)):
            # By far most words are letters, perhaps with signs after them, which are cut off.
            if len(head) < len(word):
                ids = self[head] + self._sign(word[len(head) :])
            else:
                ids = self._sign("\n") + self._merged(stem) if line_end else self._merged(" " + stem)
        else:
            ids = array("I", self._tokenizer.encode(word if line_end else " " + word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        self.chars += len(word)
        return ids


class ByteIds:
    """Ids as the tokenizer gives them for whole texts, from a bounded memory of words.

    For tokenizers that cut a text before the last space in front of each word and around
    single line ends, so that the ids of a word and what stands before it depend on
    nothing else. Texts with longer gaps, with unusual control characters or with the
    name of a special token are tokenized whole.
    """

    def __init__(self, tokenizer_file: str, max_chars: int = 12_000_000) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(tokenizer_file, encoding="utf-8") as file:
            self._special = [token["content"] for token in json.load(file)["added_tokens"]]
        self._max_chars = max_chars
        self._words = _Words(self._tokenizer)
        self.size = self._tokenizer.get_vocab_size()

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit numbers; none for a null text."""
        if not text or any(sign in text for sign in _ODD) or _INNER_SPACE.search(text) or any(name in text for name in self._special):
            return self._encode(text or "")
        if self._words.chars > self._max_chars:
            self._words = _Words(self._tokenizer)
        first, *words = text.replace("\n", " \n").split(" ")
        return self._encode(first) + b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=1)
def byte_ids(tokenizer_file: str) -> ByteIds:
    """The one memory of words of this Python process, which serves task after task."""
    return ByteIds(tokenizer_file)
