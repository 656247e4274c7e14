"""Stretches of words that repeat with a fixed period, found on a grammar.

A run is a stretch of consecutive words whose smallest period ``q`` fits into
it at least four times, that has six words or more, and that no neighbouring
word extends.  Generated lists, stuck templates and looping model output look
like this.

The words of a block of texts are compressed by a grammar: frequent pairs of
neighbouring symbols become new symbols, the most frequent first, until few
repeat, and the rest is joined neighbour by neighbour into one symbol a text.
Every run lies in the smallest symbol that holds all of it and crosses the
place where that symbol's two parts meet.  So each symbol is searched once, at
that place, and what is found holds wherever the symbol occurs; intervals that
the end of a symbol cut short lie inside the whole one and are dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4

#: A block takes texts until it has so many words.
BLOCK_WORDS = 1 << 17

#: Counted pairs are replaced as long as a round replaces more than this share of the symbols.
LEAST_SHARE = 1 / 64

BASE = np.uint64(0x9E3779B97F4A7C15)


def most_frequent(pair: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places whose pair occurs more often than the pairs that overlap it.

    ``pair`` numbers the pair at every place, -1 for none.  Pairs with equal
    counts are put in a mixed order, and of overlapping equal pairs every
    second one is taken."""
    bits = max(1, int(len(counts)).bit_length())
    mixed = (np.arange(len(counts)) * 0x9E3779B1) & ((1 << bits) - 1)
    rank = np.where((pair >= 0) & (counts[pair] > 1), (counts << bits | mixed)[pair], -1)
    first = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    of, size = rank[first], np.diff(np.append(first, len(rank)))
    chosen = (of >= 0) & (of > np.append(-1, of[:-1])) & (of > np.append(of[1:], -1))
    return np.repeat(chosen, size) & ((np.arange(len(rank)) - np.repeat(first, size)) % 2 == 0)


def grammar(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The grammar's symbols, round by round: for every occurrence of a new
    symbol its number, where it starts, where its second part starts and where it ends.

    ``words`` are word numbers and ``text`` numbers the text of each word, ascending."""
    symbol, start = words, np.arange(len(words) + 1)
    fresh, counted = int(words.max(initial=0)) + 1, True
    while True:
        own = text[start[:-1]]
        paired = own[1:] == own[:-1]
        if not paired.any():
            return
        pair = np.full(len(paired), -1)
        _, pair[paired], counts = np.unique((symbol[:-1] * fresh + symbol[1:])[paired], return_inverse=True, return_counts=True)
        if counted:
            taken = most_frequent(pair, counts)
            counted = np.count_nonzero(taken) > LEAST_SHARE * len(symbol)
        if not counted:
            first = np.flatnonzero(np.append(True, ~paired))
            place = np.arange(len(symbol)) - np.repeat(first, np.diff(np.append(first, len(symbol))))
            taken = paired & (place[:-1] % 2 == 0)
        at = np.flatnonzero(taken)
        yield fresh + pair[at], start[at], start[at + 1], start[at + 2]
        symbol = symbol.copy()
        symbol[at] = fresh + pair[at]
        symbol, start = np.delete(symbol, at + 1), np.delete(start, at + 1)
        fresh += len(counts)


class Searcher:
    """Finds runs across a given place of a sequence of word numbers."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.power = np.cumprod(np.append(np.uint64(1), np.full(len(words), BASE)))
        self.sums = np.append(np.uint64(0), np.cumsum((words.astype(np.uint64) + np.uint64(1)) * self.power[:-1]))
        three = (words[:-2] * (words.max(initial=0) + 1) + words[1:-1]) * (words.max(initial=0) + 1) + words[2:]
        order = np.argsort(three, kind="stable")
        self.back = np.full(len(words), len(words) + 1)  # words since the same three words began before
        same = np.flatnonzero(three[order][1:] == three[order][:-1])
        self.back[order[same + 1]] = order[same + 1] - order[same]
        self.within: dict[int, np.ndarray] = {}

    def possible(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether three words come again soon enough for a run in [start, end)."""
        longest = (end - start) // MIN_PERIODS
        out, scale = end - start >= MIN_WORDS, np.frexp(longest)[1]
        for k in np.unique(scale[out]).tolist():
            if k not in self.within:
                self.within[k] = np.append(0, np.cumsum(self.back < 1 << k, dtype=np.int32))
            own = np.flatnonzero(out & (scale == k))
            out[own] = self.within[k][end[own] - 2] > self.within[k][start[own] + 1]
        return out

    def across(self, start: int, middle: int, end: int) -> set[tuple[int, int, int]]:
        """All (start, end, period) of runs in [start, end) that cross ``middle``.

        Such a run has two whole periods on one side of the middle.  Sums over
        the words find these for all periods at once; the words then decide."""
        found, s, w = set(), self.sums, self.words
        for side in (1, -1):
            q = np.arange(1, min((end - start) // MIN_PERIODS, (end - middle if side > 0 else middle - start) // 2) + 1)
            a = middle if side > 0 else middle - 2 * q
            q = q[(s[a + q] - s[a]) * self.power[q] == s[a + 2 * q] - s[a + q]]
            while len(q):
                period = int(q[0])
                anchor = (middle if side > 0 else middle - 2 * period) - start
                breaks = np.flatnonzero(w[start : end - period] != w[start + period : end])
                after = int(np.searchsorted(breaks, anchor))
                low = start + (int(breaks[after - 1]) + 1 if after else 0)
                high = (start + int(breaks[after]) if after < len(breaks) else end - period) + period
                if high - low >= max(MIN_WORDS, MIN_PERIODS * period) and low < middle < high:
                    found.add((low, high, period))
                # two periods inside this stretch only repeat the shorter period
                reach = (high - middle if side > 0 else middle - low) // 2
                q = q[q > max(period, reach)]
        return found


def runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs, a row each, by start and period."""
    searcher, parts = Searcher(words), [np.empty((0, 3), np.int64)]
    for symbol, start, middle, end in grammar(words, text):
        own = np.flatnonzero(searcher.possible(start, end))
        _, first, which = np.unique(symbol[own], return_index=True, return_inverse=True)
        spans = zip(start[own][first].tolist(), middle[own][first].tolist(), end[own][first].tolist(), strict=True)
        found = [[(low - s, high - s, q) for low, high, q in searcher.across(s, m, e)] for s, m, e in spans]
        size = np.array([len(f) for f in found], np.int64)
        if not size.sum():
            continue
        # every occurrence of a symbol holds the symbol's runs
        flat, copies = np.array([r for f in found for r in f], np.int64), size[which]
        place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        run = flat[np.repeat((np.cumsum(size) - size)[which], copies) + place]
        parts.append(run + np.repeat(start[own], copies)[:, None] * [1, 1, 0])
    found = np.concatenate(parts)
    found = found[np.lexsort((-found[:, 1], found[:, 0], found[:, 2]))]
    reach = found[:, 1] + found[:, 2] * (len(words) + 1)  # only grows from one period to the next
    whole = reach > np.append(-1, np.maximum.accumulate(reach)[:-1])
    found = found[whole]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def search_texts(texts: list[str | None]) -> pa.StructArray:
    """``runs`` and ``collapsed`` of every text."""
    collapsed, listed, at = [], [], 0
    while at < len(texts):
        block, size = [], 0
        while at < len(texts) and size < BLOCK_WORDS:
            block.append((texts[at] or "").encode("utf-8", "replace").split())
            size, at = size + len(block[-1]), at + 1
        own = np.array([len(ws) for ws in block], np.int64)
        number = defaultdict(count().__next__)
        words = np.fromiter((number[w] for ws in block for w in ws), np.int64, int(own.sum()))
        found = runs(words, np.repeat(np.arange(len(own)), own)) if len(words) else np.empty((0, 3), np.int64)
        later = np.zeros(len(words) + 1, np.int64)
        np.add.at(later, found[:, 0] + found[:, 2], 1)
        np.add.at(later, found[:, 1], -1)
        kept, first = np.cumsum(later) == 0, np.cumsum(own) - own
        cuts = np.searchsorted(found[:, 0], np.append(first, len(words)))
        for i, ws in enumerate(block):
            some = found[cuts[i] : cuts[i + 1]]
            listed.append(np.column_stack((some[:, 0] - first[i], some[:, 1] - some[:, 0], some[:, 2])))
            if len(some):
                ws = [w for w, k in zip(ws, kept[first[i] :].tolist()) if k]
            collapsed.append(b" ".join(ws).decode("utf-8"))
    offsets = np.append(0, np.cumsum([len(r) for r in listed])).astype(np.int32)
    flat = np.concatenate(listed) if listed else np.empty((0, 3), np.int64)
    structs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(flat[:, i])) for i in range(3)], fields=list(RUN))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, structs), pa.array(collapsed, pa.string())], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, length and period of each in words, by start
    and period) and ``collapsed``, the words joined by one space without those
    that a run repeats after its first period.

    Words are parted by ASCII white space.  A null text and one without a word
    have no run and an empty ``collapsed``.  Columns of these names are replaced.
    """
    search = F.arrow_udf(
        lambda texts: search_texts(texts.to_pylist()),
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )
    found = docs.select(F.struct("*").alias("row"), search(F.col(text)).alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("runs", "collapsed")], "found.*")
