"""A byte-level BPE tokenizer compiled to a transducer that counts tokens.

Byte-pair encoding splits each word so that every prefix of the word has one last
token. The state after some bytes is therefore the set of places where the token now
being read may have begun, each with the token before it and the number of tokens up
to there. Reading a byte leads to one next state and changes the count by a fixed
amount. States and transitions are compiled when a text first needs them.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import regex

_NEVER = 1 << 30
_HASH = np.uint64(0x9E3779B97F4A7C15)
#: Classes of characters that decide where words begin.
_SIGN, _LETTER, _DIGIT, _SPACE, _OTHER_SPACE = range(5)
#: Bytes run through the transducer side by side, in chunks of this length.
_CHUNK = 256


def byte_letters() -> dict[str, int]:
    """The printable stand-ins for bytes in byte-level vocabularies: itself, or the next letter from U+0100."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _character_classes() -> np.ndarray:
    classes = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+"), (_OTHER_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            first, last = ord(every[run.start()]), ord(every[run.end() - 1])
            classes[first : last + 1] = kind
    classes[0xD800:0xE000] = _SIGN
    classes[ord(" ")] = _SPACE
    return classes


class _Merges:
    """Which two tokens can follow each other: those that no merge would join across their border."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]) -> None:
        pairs = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self._rank = {(a, b): r for r, (a, b, _) in enumerate(pairs)}
        self._made = {c: (r, a, b) for r, (a, b, c) in reversed(list(enumerate(pairs)))}
        self._edges: tuple[dict, dict] = ({}, {})
        self._known: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The outermost token on one side while merging goes on: (rank that made it, token)."""
        edge = self._edges[side].get(token)
        if edge is None:
            edge, part = [], token
            while part in self._made:
                edge.append((self._made[part][0], part))
                part = self._made[part][1 + side]
            edge = self._edges[side][token] = [(-1, part), *reversed(edge), (_NEVER, -1)]
        return edge

    def fit(self, left: int, right: int) -> bool:
        known = self._known.get((left, right))
        if known is None:
            a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
            while True:
                next_a, next_b = a[i + 1][0], b[j + 1][0]
                rank = self._rank.get((a[i][1], b[j][1]), _NEVER)
                if rank < next_a and rank <= next_b:
                    known = False
                    break
                if next_a == next_b == _NEVER:
                    known = True
                    break
                if next_a <= next_b:
                    i += 1
                else:
                    j += 1
            self._known[left, right] = known
        return known


class TokenCounter:
    """Counts the tokens of texts as the tokenizer in a tokenizers file splits them.

    For byte-level BPE with the usual word pattern. Special tokens spelled out in a
    text count as one token each, which is the library's default. ``max_states``
    bounds the compiled states; beyond it, compiling starts afresh.
    """

    def __init__(self, tokenizer_file: str, max_states: int = 400_000) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        special = {x["content"] for x in spec["added_tokens"]}
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        decode = lambda token: bytes(map(letters.__getitem__, token))
        vocabulary = {decode(k): v for k, v in spec["model"]["vocab"].items() if k not in special}
        merges = [tuple(map(decode, m.split(" ") if isinstance(m, str) else m)) for m in spec["model"]["merges"]]
        self._merges = _Merges(vocabulary, merges)
        self._classes = _character_classes()
        self._max_states = max_states
        self._next_node: dict[int, int] = {}
        self._token = [-1]
        for word, token in vocabulary.items():
            node = 0
            for byte in word:
                node = self._next_node.setdefault(node << 8 | byte, len(self._token))
                if node == len(self._token):
                    self._token.append(-1)
            self._token[node] = token
        self._inner = {k >> 8 for k in self._next_node}
        self._forget()

    def _forget(self) -> None:
        # A state lists its open starts as (node << 32 | previous token + 1 << 8 | count + 128).
        start = array("q", [128]).tobytes()
        self._states, self._ids = [start], {start: 0}
        self._resize(1 << 18)

    def _resize(self, slots: int) -> None:
        old = getattr(self, "_keys", None) if slots > 1 << 18 else None
        kept = old >= 0 if old is not None else None
        columns = (old[kept], self._to[kept], self._change[kept]) if old is not None else ([], [], [])
        self._keys, self._to = np.full(slots, -1, np.int64), np.zeros(slots, np.int32)
        self._change, self._shift, self._used = np.zeros(slots, np.int8), np.uint64(64 - slots.bit_length() + 1), 0
        for row in zip(*columns):
            self._insert(*map(int, row))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * _HASH >> self._shift).astype(np.int64)

    def _insert(self, key: int, to: int, change: int) -> None:
        slot = int(self._slot(np.array([key]))[0])
        while self._keys[slot] >= 0:
            slot = (slot + 1) % self._keys.size
        self._keys[slot], self._to[slot], self._change[slot] = key, to, change
        self._used += 1

    def _compile(self, key: int) -> None:
        """Add the transition of a state (key >> 8) by a byte (key & 255)."""
        byte, starts, last, change = key & 255, [], None, 0
        for packed in array("q", self._states[key >> 8]):
            node = self._next_node.get(packed >> 32 << 8 | byte)
            if node is None:
                continue
            before, count = (packed >> 8 & 0xFFFFFF) - 1, (packed & 255) - 128
            token = self._token[node]
            if last is None and token >= 0 and (before < 0 or self._merges.fit(before, token)):
                last, change = token, count + 1
            if node in self._inner:
                starts.append((node, before, count))
        state = array("q", [node << 32 | before + 1 << 8 | count - change + 128 for node, before, count in starts])
        state.append(last + 1 << 8 | 128)
        packed = state.tobytes()
        to = self._ids.setdefault(packed, len(self._states))
        if to == len(self._states):
            self._states.append(packed)
        self._insert(key, to, change)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The table slots of transitions, compiling those not yet there."""
        slots = self._slot(keys)
        found = self._keys[slots]
        wrong = np.flatnonzero(found != keys)
        while wrong.size:
            missing = found[wrong] < 0
            if missing.any():
                for key in np.unique(keys[wrong[missing]]).tolist():
                    self._compile(key)
                if self._used * 3 > self._keys.size:
                    self._resize(4 * self._keys.size)
                return self._find(keys)
            slots[wrong] = (slots[wrong] + 1) % self._keys.size
            found[wrong] = self._keys[slots[wrong]]
            wrong = wrong[found[wrong] != keys[wrong]]
        return slots

    def _run(self, data: np.ndarray, begins: np.ndarray, changes: np.ndarray, first: np.ndarray, end: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Read data[first:end] of every chunk side by side, noting changes of the count; returns the last states."""
        order = np.argsort(first - end, kind="stable")
        at, left, now = first[order].copy(), (end - first)[order], state[order].astype(np.int64)
        active = int(np.count_nonzero(left > 0))
        step = 0
        while active:
            where = at[:active]
            now[:active][begins[where]] = 0
            slots = self._find(now[:active] << 8 | data[where])
            now[:active] = self._to[slots]
            changes[where] = self._change[slots]
            where += 1
            step += 1
            while active and left[active - 1] <= step:
                active -= 1
        last = np.empty_like(now)
        last[order] = now
        return last

    def _changes(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The change of the token count at every byte. ``begins`` marks the first byte of each word.

        Each chunk maps the state before it to a state after it. A word's first byte
        resets the state, so from there on the map is known without the state before.
        The scan hands known states on to the bytes before that point; a chunk without
        such a byte passes its state on to the next one.
        """
        changes = np.zeros(data.size, np.int8)
        starts = np.arange(0, data.size, _CHUNK)
        ends = np.minimum(starts + _CHUNK, data.size)
        marks = np.append(np.flatnonzero(begins), data.size)
        heads = np.minimum(marks[np.searchsorted(marks, starts)], ends)
        after = self._run(data, begins, changes, heads, ends, np.zeros(starts.size, np.int64))
        known = heads < ends
        open_heads = np.flatnonzero(heads > starts)
        while open_heads.size:
            ready = known[open_heads - 1]
            chunks = open_heads[ready]
            last = self._run(data, begins, changes, starts[chunks], heads[chunks], after[chunks - 1])
            whole = ~known[chunks]
            after[chunks[whole]] = last[whole]
            known[chunks] = True
            open_heads = open_heads[~ready]
        return changes

    def _word_begins(self, points: np.ndarray, text_begins: np.ndarray) -> np.ndarray:
        """Where words begin: an optional space with letters, digits or signs, contractions, or white space."""
        kind = self._classes[points]
        first = np.zeros(points.size, bool)
        first[text_begins] = True
        last = np.append(first[1:], True)
        space = kind >= _SPACE
        before, space_before = np.append(0, kind[:-1]), np.append(False, space[:-1])
        space_after = np.append(space[1:], True) | last
        begins = np.where(space, ~space_before | ~space_after, np.where(space_before, before != _SPACE, kind != before)) | first
        # 's 't 'm 'd 're 've 'll stand alone if a word begins at the apostrophe.
        for i in np.flatnonzero((points == ord("'")) & begins).tolist():
            tail = points[i + 1 : i + 3]
            end = next((i + 1 + j for j in range(tail.size) if last[i + j]), i + 1 + tail.size)
            follows = "".join(map(chr, points[i + 1 : end]))
            size = 1 if follows[:1] in ("s", "t", "m", "d") and follows else 2 if follows in ("re", "ve", "ll") else 0
            # The apostrophe may itself have been part of the contraction before it.
            if size and begins[i]:
                begins[i + 1] = False
                if i + 1 + size < points.size:
                    begins[i + 1 + size] = True
        return begins

    def count(self, texts: Sequence[str | None]) -> list[int]:
        """The number of tokens in each text; 0 for a null or empty one."""
        if len(self._states) > self._max_states:
            self._forget()
        parts: list[str] = []
        owner: list[int] = []
        totals = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            split = self._special.split(text or "") if self._special else [text or ""]
            totals[i] += len(split) - 1
            for part in filter(None, split):
                parts.append(part)
                owner.append(i)
        if parts:
            text = "".join(parts)
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            text_begins = np.cumsum([0, *map(len, parts[:-1])])
            sizes = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
            places = np.cumsum(sizes) - sizes
            data = np.frombuffer(text.encode(), np.uint8)
            begins = np.zeros(data.size, bool)
            begins[places[self._word_begins(points, text_begins)]] = True
            changes = self._changes(data, begins)
            np.add.at(totals, owner, np.add.reduceat(changes, places[text_begins], dtype=np.int64))
        return totals.tolist()


@lru_cache(maxsize=1)
def token_counter(tokenizer_file: str) -> TokenCounter:
    """The one counter of this Python process; what it has compiled serves task after task."""
    return TokenCounter(tokenizer_file)
