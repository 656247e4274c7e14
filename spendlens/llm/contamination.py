"""Benchmark passages inside documents, found by edit distance.

Words are the symbols.  The CGK random walk reads a sequence and repeats or
advances at each step by a random bit of the current symbol, so that sequences
with few edits give streams with few different places.  A few places of the
stream, drawn at random, are the hash of a window; windows of the documents that
share a hash with an item in any repetition are compared with it exactly.
Repetitions are added until edited copies of the items are found at the wanted
rate.  Only windows are hashed that hold as many of the benchmark's word pairs as the
allowed edits leave.  Items of a few words would be found everywhere; these count
only where a whole line or text consists of them.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.tables import join_small

#: Places of the stream that make up one hash.
PLACES = 2
#: Characters that are searched at a time, but for longer texts.
CHUNK = 1 << 22

LETTER = np.array([chr(i).isalnum() for i in range(1 << 16)])
#: Letters of scripts that put no spaces between words.
UNSPACED = np.array([unicodedata.name(chr(i), "").split(" ")[0] in ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR") for i in range(1 << 16)])


def words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, in order, and where each text's
    words end. Words are runs of letters and digits, in lower case; of scripts without
    spaces, every letter is a word."""
    lowered = [(t or "").lower() for t in texts]
    c = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "replace"), np.uint32)
    letter = LETTER[np.minimum(c, 0xFFFF)] | (c >= 0x20000)
    alone = letter & (UNSPACED[np.minimum(c, 0xFFFF)] | (c >= 0x20000))
    before, alone_before = np.append(False, letter[:-1]), np.append(False, alone[:-1])
    begins = letter & (~before | alone | alone_before)
    starts, ends = np.flatnonzero(begins), np.flatnonzero(before & (~letter | begins))
    factor = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.full(len(c) + 1, factor, np.uint64))
    inverse = np.cumprod(np.full(len(c) + 1, pow(factor, -1, 1 << 64), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(c * powers[:-1], dtype=np.uint64)))
    text_ends = np.cumsum([len(t) + 1 for t in lowered])
    return (sums[ends] - sums[starts]) * inverse[starts], np.searchsorted(starts, text_ends)


def walk(symbols: np.ndarray, starts: np.ndarray, steps: np.ndarray, places: set[int]) -> np.ndarray:
    """Hashes of the windows of ``symbols`` at ``starts``: their streams at ``places``."""
    at, key = starts.copy(), np.zeros(len(starts), np.uint64)
    for j, step in enumerate(steps):
        symbol = symbols[at]
        if j in places:
            key = key * np.uint64(0x9E3779B97F4A7C15) + symbol + np.uint64(1)
        at += ((symbol * step) >> np.uint32(31)).astype(np.int64)
    return key


def pair_places(symbols: np.ndarray) -> np.ndarray:
    """A hash below 2**22 for each pair of neighbouring symbols."""
    return (symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(10)


def edits(item: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """For each row of ``regions``, the fewest word edits that turn some part of it into ``item``."""
    across = np.arange(regions.shape[1] + 1, dtype=np.int16)
    row = np.zeros((len(regions), len(across)), np.int16)
    for word in item:
        new = row + np.int16(1)
        np.minimum(new[:, 1:], row[:, :-1] + (regions != word), out=new[:, 1:])
        row = np.minimum.accumulate(new - across, axis=1) + across
    return row.min(axis=1)


class Index:
    """Hashes of a block of benchmark items, in classes of similar length."""

    def __init__(self, items: list[tuple[int, str]], max_share: float, recall: float, min_words: int = 5):
        hashes, ends = words([text for _, text in items])
        self.vocabulary = np.unique(hashes)
        self.other = len(self.vocabulary)  # stands for every word that no item has
        self.first = np.zeros(1 << 16, bool)  # whether a word of the vocabulary begins with these 16 bits
        self.first[self.vocabulary >> np.uint64(48)] = True
        parts = np.split(np.searchsorted(self.vocabulary, hashes).astype(np.uint32), ends[:-1])
        #: id, words and allowed edits
        self.items = [(i, w, int(max_share * len(w))) for (i, _), w in zip(items, parts) if len(w) >= min_words]
        self.pairs = np.zeros(1 << 22, bool)
        for _, own, _ in self.items:
            self.pairs[pair_places(own)] = True
        self.classes = []
        left = sorted(range(len(self.items)), key=lambda i: len(self.items[i][1]))
        while left:
            low = len(self.items[left[0]][1])
            own = [i for i in left if len(self.items[i][1]) <= 1.25 * low]
            left = left[len(own) :]
            self.classes.append((low, own, self._tables(own, low, recall)))

    def _tables(self, own: list[int], low: int, recall: float) -> list:
        rng = np.random.default_rng(low)
        pad = np.full(2 * low + 1, self.other, np.uint32)
        whole = np.concatenate([x for i in own for x in (self.items[i][1], pad + np.uint32(1))])  # no text goes on like this
        begins = np.cumsum([0, *(len(self.items[i][1]) + len(pad) for i in own[:-1])])
        # copies with as many random edits as are allowed, to see how often they are found
        copies, starts, copy_of = [], [], []
        at = 0
        for n in range(max(200, len(own))):
            item = own[n % len(own)]
            words = self.items[item][1].tolist()
            for _ in range(self.items[item][2]):
                place, kind = int(rng.integers(len(words))), int(rng.integers(3))
                words[place : place + (kind != 1)] = [] if kind == 2 and len(words) > 1 else [self.other]
            starts += [at, at + 1]
            copy_of += [(n, item)] * 2
            copies += [np.array(words, np.uint32), pad]
            at += len(words) + len(pad)
            if n >= 2000:
                break
        copies, starts, found, tables = np.concatenate(copies), np.array(starts), set(), []
        total = copy_of[-1][0] + 1
        while len(found) < recall * total:
            steps = rng.integers(1 << 32, size=2 * low, dtype=np.uint32) | np.uint32(1)
            places = set(rng.choice(3 * low // 2, PLACES, replace=False).tolist())
            keys = defaultdict(list)
            for item, key in zip(own, walk(whole, begins, steps, places).tolist()):
                keys[key].append(item)
            found.update(n for (n, item), key in zip(copy_of, walk(copies, starts, steps, places).tolist()) if item in keys.get(key, ()))
            tables.append((steps, places, dict(keys), np.array(sorted(keys), np.uint64)))
        return tables

    def symbols(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' words as places in the vocabulary, and where each text ends."""
        hashes, ends = words(texts)
        out = np.full(len(hashes), self.other, np.uint32)
        maybe = np.flatnonzero(self.first[hashes >> np.uint64(48)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), self.other - 1)
        same = self.vocabulary[place] == hashes[maybe]
        out[maybe[same]] = place[same]
        return out, ends

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """(place of the text, item id, edits) for every item found in a text."""
        if not self.items:
            return
        symbols, ends = self.symbols(texts)
        longest = max(len(w) for _, w, _ in self.items)
        pad = np.full(4 * longest, self.other, np.uint32)
        symbols = np.concatenate((pad, symbols, pad))
        ends = ends + len(pad)
        inside = np.concatenate(([0], np.cumsum(self.pairs[pair_places(symbols)], dtype=np.int32)))
        near: dict[int, set[int]] = defaultdict(set)  # starts by item
        for low, own, tables in self.classes:
            width = max(len(self.items[i][1]) + self.items[i][2] for i in own) - 1
            needed = min(len(self.items[i][1]) - 1 - 2 * self.items[i][2] for i in own)  # an edit breaks two pairs at most
            starts = np.flatnonzero(inside[width:] - inside[:-width] >= needed)
            starts = starts[starts < len(symbols) - len(pad)]
            for steps, places, keys, known_keys in tables if len(starts) else ():
                hashes = walk(symbols, starts, steps, places)
                place = np.minimum(np.searchsorted(known_keys, hashes), len(known_keys) - 1)
                hit = known_keys[place] == hashes
                for key in np.unique(hashes[hit]).tolist():
                    for i in keys[key]:
                        near[i].update(starts[hashes == np.uint64(key)].tolist())
        done: dict[tuple[int, int], int] = {}
        for i, found in near.items():
            item, own, allowed = self.items[i]
            at = np.sort(np.fromiter(found, np.int64, len(found)))
            has = np.zeros(self.other + 1, bool)
            has[own] = True
            inside = np.lib.stride_tricks.sliding_window_view(symbols, len(own) + allowed)[at]
            at = at[np.count_nonzero(has[inside], axis=1) >= len(own) - allowed]
            doc = np.searchsorted(ends, at, "right")
            picked, covered = [], (-1, -1)
            for n, start in enumerate(zip(doc.tolist(), at.tolist())):
                if start > covered:  # the comparison covers the document's starts up to here
                    picked.append(n)
                    covered = start[0], start[1] + allowed
            if not picked:
                continue
            at, doc = at[picked], doc[picked]
            place = at[:, None] + np.arange(-allowed, 2 * allowed + len(own))
            within = np.searchsorted(ends, place, "right") == doc[:, None]
            for d, n in zip(doc.tolist(), edits(own, np.where(within, symbols[place], self.other)).tolist()):
                if n <= allowed:
                    done[d, item] = min(n, done.get((d, item), n))
        for (doc, item), n in sorted(done.items()):
            yield doc, item, n


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def whole_lines(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and item such that the document, or a line of
    it, has the item's words and no others."""
    line = F.explode(F.array_distinct(F.array_append(F.split("text", "\n"), F.col("text"))))
    lines = docs.select("doc_id", line.alias("line")).select("doc_id", plain_words(F.col("line")).alias("line"))
    wanted = items.select("item_id", plain_words(F.col("text")).alias("line")).where("line <> ''").distinct()
    return join_small(lines, wanted, "line", "inner").select("doc_id", "item_id").distinct().withColumn("edits", F.lit(0).cast("long"))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, max_share: float = 0.2, recall: float = 0.98, min_words: int = 5, block: int = 5000
) -> DataFrame:
    """One row (doc_id, item_id, ``edits``) for each document and benchmark item
    such that a passage of the document is the item but for ``edits`` inserted,
    removed or replaced words, at most ``max_share`` of the item's words.

    Case and punctuation don't count.  Items with fewer than ``min_words`` words
    match only a whole line or text without any edit.  Null texts, and items
    without a word, match nothing.  The benchmark is read in blocks of ``block`` items, so that an index has a
    bounded size; every block is held against all documents.
    """
    schema = "doc_id long, item_id long, edits long"
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text")
    found, short = None, []

    def against(rows: list[tuple[int, str]]) -> DataFrame:
        index = Index(rows, max_share, recall, min_words)
        n_words = np.diff(words([text for _, text in rows])[1], prepend=0)
        short.extend(row for row, n in zip(rows, n_words.tolist()) if 0 < n < min_words)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                place = np.cumsum(b.text.str.len().fillna(0).to_numpy()) // CHUNK
                for _, part in b.groupby(place):
                    ids = part.doc_id.tolist()
                    found = [(ids[d], i, n) for d, i, n in index.search(part.text.tolist())]
                    yield pd.DataFrame(found, columns=["doc_id", "item_id", "edits"])

        # as text, since a null would turn the other ids into floats
        return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(search, schema.replace("doc_id long", "doc_id string")).withColumn(
            "doc_id", F.col("doc_id").cast("long")
        )

    rows: list[tuple[int, str]] = []
    for r in items.orderBy("item_id", "text").toLocalIterator():
        rows.append((r["item_id"], r["text"]))
        if len(rows) == block:
            found, rows = against(rows) if found is None else found.unionByName(against(rows)), []
    if rows or found is None:
        found = against(rows) if found is None else found.unionByName(against(rows))
    if short:
        found = found.unionByName(whole_lines(docs, docs.sparkSession.createDataFrame(short, "item_id long, text string")))
    return found
