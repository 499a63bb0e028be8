"""Token counts of whole texts from a byte-level BPE vocabulary compiled to a transducer.

Counting needs no token ids, so the vocabulary becomes a deterministic
finite-state transducer over characters: each transition says by how many
tokens the count of the text read so far changes. A state holds

* where the splitting pattern stands (inside letters, digits, signs, white
  space, or a contraction that is still undecided), and
* for every place where the next token could have begun, the vocabulary-trie
  node reached since then, the token before it and the count up to it.

BPE output is determined by neighbouring pairs: a token may follow another
exactly if merging the two texts together yields the same two tokens. So one
candidate survives per character and the subset construction is
deterministic. States are compiled when a text first reaches them.

Long texts are cut into chunks. A chunk's map takes the state before it to the
state after it and a count; maps compose associatively, so they are combined
pairwise like a prefix scan, in any grouping.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchwise.llm.tokens import _Remembered, byte_symbols

CHUNK = 1 << 15
FEW = 12
BREAK = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
KINDS = {"L": regex.compile(r"\p{L}"), "N": regex.compile(r"\p{N}"), "W": regex.compile(r"\p{White_Space}")}
FIRST = ((0, -1, 0),)


def kind(char: str) -> str:
    """Letter, number, white space or sign."""
    return next((k for k, pattern in KINDS.items() if pattern.match(char)), "S")


class State(dict):
    """Compiled transitions: character -> (tokens emitted, next state)."""

    __slots__ = ("compile", "mode", "open", "held")

    def __init__(self, compile_, mode: str, open_: tuple, held: str):
        self.compile, self.mode, self.open, self.held = compile_, mode, open_, held

    def __missing__(self, char: str):
        self[char] = step = self.compile(self, char)
        return step


@dataclass
class ChunkMap:
    """What a chunk does to any state before it.

    Up to the first break the chunk is read from that state; a break always
    starts a new piece of the splitting pattern, so everything after it is
    known already: ``count`` tokens and the state ``after``. A chunk without
    a break is all ``head``.
    """

    head: str
    count: int
    after: State | None


class TokenCounter:
    """Counts what the library's tokenizer for the same file would return."""

    def __init__(self, path: str, most_states: int = 150_000):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        self.symbols = byte_symbols()
        special = [t["content"] for t in description["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        to_byte = {s: b for b, s in self.symbols.items()}
        self.text_of, self.trie, self.token_at = {}, {}, {}
        for symbols, token in description["model"]["vocab"].items():
            if symbols in special:
                continue
            node = 0
            for symbol in symbols:
                node = self.trie.setdefault(node << 8 | to_byte[symbol], len(self.trie) + 1)
            self.token_at[node], self.text_of[token] = token, symbols
        self.deeper: dict[int, list[int]] = {}  # tokens that go on from a node, where they are few
        parent = {child: step >> 8 for step, child in self.trie.items()}
        for end, token in self.token_at.items():
            node = end
            while node := parent[node]:
                self.deeper.setdefault(node, []).append(token)
        self.follows = _Remembered(self._follows, 300_000)
        self.options = _Remembered(self._options, 300_000)
        self.states: dict[tuple, State] = {}
        self.most_states = most_states

    def _follows(self, pair: tuple[int, int]) -> bool:
        tokens = [t for t in pair if t >= 0]
        merged = self.library.model.tokenize("".join(self.text_of[t] for t in tokens))
        return [t.id for t in merged] == tokens

    def _options(self, place: tuple):
        """The token before a place, or only the tokens it lets through if few go on from there.

        Places that differ in the token before them but not in what may still
        follow then fall together, and hopeless ones can go.
        """
        node, before = place
        deeper = self.deeper.get(node, ())
        if len(deeper) > FEW:
            return before
        if isinstance(before, tuple):
            return tuple(t for t in deeper if t in before)
        return tuple(t for t in deeper if self.follows[before, t])

    def _feed(self, places: tuple, char: str) -> tuple[int, tuple]:
        """Read one character of a piece; returns the change of its count and the new places."""
        emitted = 0
        for byte in char.encode():
            moved, last, change = [], -1, 0
            for node, before, count in places:
                node = self.trie.get(node << 8 | byte)
                if node is None:
                    continue
                token = self.token_at.get(node)
                if token is not None and (token in before if isinstance(before, tuple)
                                          else self.follows[before, token]):
                    last, change = token, count + 1
                options = self.options[node, before]
                if options != ():
                    moved.append((node, options, count))
            places = (*((n, b, c - change) for n, b, c in moved), (0, last, 0))
            emitted += change
        return emitted, places

    def _state(self, mode: str, places: tuple = FIRST, held: str = "") -> State:
        key = (mode, places, held)
        state = self.states.get(key)
        if state is None:
            if len(self.states) >= self.most_states:
                for old in self.states.values():
                    old.clear()  # states refer to each other
                self.states.clear()
            state = self.states[key] = State(self._compile, *key)
        return state

    def _begin(self, char: str) -> tuple[int, State]:
        what = kind(char)
        if what == "W":
            return 0, self._state("W", FIRST, char)
        emitted, places = self._feed(FIRST, char)
        return emitted, self._state("'" if char == "'" else what, places)

    def _compile(self, state: State, char: str) -> tuple[int, State]:
        mode, places, held, what = state.mode, state.open, state.held, kind(char)
        if mode == "W":
            if what == "W":
                emitted, places = self._feed(places, held)
                return emitted, self._state("W", places, char)
            emitted, places = self._feed(FIRST, held)
            if held == " ":  # a single space belongs to what follows it
                more, places = self._feed(places, char)
                return emitted + more, self._state(what, places)
            more, after = self._begin(char)
            return emitted + more, after
        if held:  # an apostrophe and the first of two letters of a contraction
            if held + char in ("re", "ve", "ll"):
                first, places = self._feed(places, held)
                return first + self._feed(places, char)[0], self._state("")
            emitted, letters = self._begin(held)
            more, after = letters[char]
            return emitted + more, after
        if mode == "'":
            if char in "stmd":
                return self._feed(places, char)[0], self._state("")
            if char in "rvl":
                return 0, self._state("'", places, char)
            mode = "S"
        if mode == what:
            emitted, places = self._feed(places, char)
            return emitted, self._state(what, places)
        return self._begin(char)

    def read(self, text: str, state: State) -> tuple[int, State]:
        """Run the transducer from a state."""
        count = 0
        for char in text:
            emitted, state = state[char]
            count += emitted
        return count, state

    def finish(self, state: State) -> int:
        """Tokens of what a state still holds back when the text or piece ends."""
        if not state.held:
            return 0
        return self._feed(state.open if state.mode == "W" else FIRST, state.held)[0]

    def chunk_map(self, chunk: str) -> ChunkMap:
        found = BREAK.search(chunk)
        if not found:
            return ChunkMap(chunk, 0, None)
        return ChunkMap(chunk[:found.start()], *self.read(chunk[found.start():], self._state("")))

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if left.after is None:
            return self._joined(left.head, right)
        count, state = self.read(right.head, left.after)
        if right.after is None:
            return ChunkMap(left.head, left.count + count, state)
        return ChunkMap(left.head, left.count + count + self.finish(state) + right.count, right.after)

    def _joined(self, head: str, right: ChunkMap) -> ChunkMap:
        if right.after is None:
            return self.chunk_map(head + right.head)
        return ChunkMap(head + right.head, right.count, right.after)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for null. Strings of special tokens count as one each."""
        parts = self.special.split(text or "") if self.special else [text or ""]
        total = len(parts) - 1
        for part in parts:
            maps = [self.chunk_map(part[i:i + CHUNK]) for i in range(0, len(part), CHUNK)]
            while len(maps) > 1:
                maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                        for i in range(0, len(maps), 2)]
            for whole in maps:
                count, state = self.read(whole.head, self._state(""))
                total += count + self.finish(state)
                if whole.after is not None:
                    total += whole.count + self.finish(whole.after)
        return total


@lru_cache(maxsize=1)
def compiled(path: str) -> TokenCounter:
    """One transducer per Python process, kept from task to task."""
    return TokenCounter(path)


def token_count(path: str, text: Column) -> Column:
    """Number of tokens of each text under the vocabulary file; 0 for null and empty texts."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = compiled(path)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
