"""Pack documents into training sequences of a fixed number of tokens.

Only the histogram of piece lengths decides how sequences are composed, so the
optimisation costs the same for a thousand documents and for a trillion:

1. Each document becomes token ids plus an end mark; only documents longer
   than a sequence are cut, into full pieces and a rest.
2. The configuration linear program asks how often to use each *pattern* (a
   multiset of lengths that fits a sequence) so that all pieces are covered by
   the fewest sequences. It is solved by multiplicative weights: lengths that
   lag behind become dearer, and a knapsack dynamic program prices patterns.
3. The fractional solution is rounded down to pieces that exist, in patterns
   that leave hardly any room; what is left goes through the program again. The
   last pieces, about one in a hundred, go into the fullest sequence with room.
4. Every length's pieces are numbered across the cluster and read their
   sequence and offset from the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwise.llm.common import freeing_memory, gapless_ranks, materialize
from pitchwise.llm.tokens import word_tokenizer

END_ID = b"\0\0\0\0"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of each document (``doc_id``, ``text``).

    A null text is empty and still has its end mark. Other columns are ignored.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        width = 4 * capacity
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.id_bytes(text or "") + END_ID
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(freeing_memory(cut), PIECE_SCHEMA)


def _price(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Unbounded knapsack: the length to add at each capacity for the dearest filling."""
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, dtype=np.int64)
    ends = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        fits = ends[room]
        if fits:
            value = prices[:fits] + best[room - lengths[:fits]]
            k = int(value.argmax())
            best[room], choice[room] = value[k], lengths[k]
    return choice


def _fractional(counts: np.ndarray, capacity: int, rounds: int, step: float) -> Counter:
    """Pattern -> how often to use it, from multiplicative weights over the lengths."""
    lengths = np.flatnonzero(counts)
    need = counts[lengths].astype(float)
    prices = lengths / capacity
    covered = np.zeros(len(lengths))
    slot = np.zeros(capacity + 1, dtype=np.int64)
    slot[lengths] = np.arange(len(lengths))
    uses: Counter = Counter()
    for _ in range(rounds):
        choice = _price(prices, lengths, capacity)
        patterns = [[length] for length in lengths.tolist()]  # each length with its dearest company
        room = capacity - lengths
        active = np.flatnonzero(choice[room])
        while len(active):
            added = choice[room[active]]
            for i, length in zip(active.tolist(), added.tolist()):
                patterns[i].append(length)
            room[active] -= added
            active = active[choice[room[active]] > 0]
        lag = np.maximum(0.0, (_ + 1) / rounds - covered / need)
        for i in np.argsort(-lengths * lag, kind="stable").tolist():
            items = Counter(patterns[i])
            amount = min((( _ + 1) / rounds * need[slot[a]] - covered[slot[a]]) / b
                         for a, b in items.items())
            if amount > 0:
                uses[tuple(sorted(patterns[i], reverse=True))] += amount
                for a, b in items.items():
                    covered[slot[a]] += amount * b
        prices = prices * np.exp(step * ((_ + 1) / rounds - covered / need))
    return uses


def plan_sequences(counts: np.ndarray, capacity: int, rounds: int = 12, phases: int = 40,
                   step: float = 0.5) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and how many sequences use each; ``counts[n]`` pieces have n tokens.

    Patterns of few long pieces are used first, so that short ones are there to
    fill the gaps at the end. Where the last patterns took pieces that the rest
    would have needed, they are dissolved again, but only if that saves a sequence.
    """
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    for _ in range(phases):
        uses = _fractional(left, capacity, rounds, step)
        before = len(plan)
        for pattern, use in sorted(uses.items(), key=lambda used: (len(used[0]), -used[1])):
            items = Counter(pattern)
            times = min(max(1, int(use)), *(int(left[a]) // b for a, b in items.items()))
            if times > 0 and sum(pattern) >= 0.998 * capacity:
                plan.append((pattern, times))
                for a, b in items.items():
                    left[a] -= b * times
        if len(plan) == before or left.sum() <= 0.01 * counts.sum():
            break
    full = plan + _best_fit(left, capacity)
    for kept in sorted({len(plan) * part // 16 for part in range(1, 16)} - {0}, reverse=True):
        for pattern, times in plan[kept:]:
            np.add.at(left, list(pattern), times)
        del plan[kept:]
        full = min(full, plan + _best_fit(left, capacity), key=lambda patterns: sum(times for _, times in patterns))
    return full


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each into the fullest sequences with room, equal ones together."""
    open_by_room: dict[int, Counter] = defaultdict(Counter)
    for length in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[length])
        while todo:
            room = min((r for r in open_by_room if r >= length), default=None)
            if room is None:
                each = min(capacity // length, todo)
                times = todo // each
                open_by_room[capacity - each * length][(length,) * each] += times
                todo -= times * each
                continue
            pattern, times = next(iter(open_by_room[room].items()))
            used = min(times, todo)
            open_by_room[room][pattern] -= used
            if not open_by_room[room][pattern]:
                del open_by_room[room][pattern]
            if not open_by_room[room]:
                del open_by_room[room]
            open_by_room[room - length][pattern + (length,)] += used
            todo -= used
    return [(p, n) for patterns in open_by_room.values() for p, n in patterns.items() if n]


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """Sorted (length, rank) starts, and the sequence and offset of each start."""
    taken = np.zeros(capacity + 1, dtype=np.int64)
    keys, sequences, offsets = [], [], []
    first = 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            keys.append((length << 48) + int(taken[length]))
            sequences.append(first)
            offsets.append(offset)
            taken[length] += times
            offset += length
        first += times
    order = np.argsort(np.array(keys, dtype=np.int64))
    return tuple(np.array(x, dtype=np.int64)[order] for x in (keys, sequences, offsets))


def pack_sequences(spark: SparkSession, docs: DataFrame, tokenizer_path: str,
                   capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Columns: those of :func:`token_pieces`, ``sequence_id`` and ``offset``.
    Repeated documents are packed as often as they occur; an empty table gives
    no rows.
    """
    pieces = materialize(spark, token_pieces(docs, tokenizer_path, capacity), "token-pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[row["length"]] = row["count"]
    keys, sequences, offsets = _places(plan_sequences(counts, capacity), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy() << 48) + rank.to_numpy()
        at = np.searchsorted(keys, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + key - keys[at], "offset": offsets[at]})

    ranked = gapless_ranks(pieces, "length", ["doc_id", "piece", "ids_crc32"], "rank")
    return (ranked.withColumn("place", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    "place.sequence_id", "place.offset"))
