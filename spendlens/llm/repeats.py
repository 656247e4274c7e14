"""Removal of long passages that repeat, within and across documents.

Every string of LENGTH bytes that also starts earlier is removed.  To bring equal
strings together without moving the corpus, each string is filed under its
minimizer, the least hash of the SEED-byte strings inside it; neighbouring
strings with the same minimizer travel as one piece, at first only as a hash.
Pieces that are whole copies are settled by that hash.  Different pieces under
one minimizer are fetched and indexed: a suffix array gives their Burrows-Wheeler
transform, of which only the run heads keep a sampled match length; streaming
these samples in text order gives the longest match at every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.tables import join_small
from spendlens.llm.common import saved

LENGTH, SEED = 100, 32
#: Bytes of text hashed at a time, and bytes of pieces indexed at a time, at least.
CHUNK, BLOCK = 1 << 20, 1 << 22
#: A piece has no more strings than this, also in a text like "aaaa...".
MOST = 256
FACTOR = 0x9E3779B97F4A7C15
#: Bytes between the beginnings of two texts of one id; no text is longer.
FAR = 1 << 32

#: The minimizer has 48 bits, and the number of strings is negative for pieces
#: that may repeat themselves, to move fewer bytes.
PIECE = "minimizer long, piece long, doc_id long, start long, strings int"


def pieces(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The pieces of all texts: minimizer, hash, place of the text, start, number
    of strings, and whether it may repeat itself, having its minimizer twice."""
    whole = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(whole) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    powers = np.cumprod(np.full(len(whole), FACTOR, np.uint64))
    inverse = np.cumprod(np.full(len(whole), pow(FACTOR, -1, 1 << 64), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((whole + np.uint64(1)) * powers, dtype=np.uint64)))
    least = (sums[SEED:] - sums[:-SEED]) * inverse[: len(whole) - SEED + 1]
    least = (least ^ (least >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    seeds, width = least, 1
    while width < LENGTH - SEED + 1:  # least hash of a growing number of neighbours
        step = min(width, LENGTH - SEED + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    whole_string = text[: len(least)] == text[LENGTH - 1 :]
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (text[1 : len(least)] != text[: len(least) - 1])))
    heads = np.flatnonzero(new)
    if (np.diff(heads, append=len(least)) > MOST).any():
        since = np.arange(len(least)) - np.repeat(heads, np.diff(heads, append=len(least)))
        heads = np.flatnonzero(since % MOST == 0)
    # strings that would reach into the next text are the last ones of their piece
    strings = np.add.reduceat(whole_string, heads, dtype=np.int64)
    heads, strings = heads[strings > 0], strings[strings > 0]
    stop = heads + strings + LENGTH - 1
    piece = (sums[stop] - sums[heads]) * inverse[heads] + stop.astype(np.uint64) - heads.astype(np.uint64)
    window, last = np.arange(width), heads + strings - 1
    first_seed = heads + np.argmax(seeds[heads[:, None] + window] == least[heads, None], axis=1)
    last_seed = last + width - 1 - np.argmax(seeds[last[:, None] + window[::-1]] == least[heads, None], axis=1)
    begins = np.concatenate(([0], ends[:-1]))
    return (least[heads] >> np.uint64(16)).view(np.int64), piece.view(np.int64), text[heads], heads - begins[text[heads]], strings, first_seed != last_seed


def suffixes(text: np.ndarray) -> np.ndarray:
    """The suffix array of ``text`` by prefix doubling; all suffixes differ."""
    rank, step = text.astype(np.int64), 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[:-step] = rank[step:] + 1
        key = rank * (int(ahead.max()) + 1) + ahead
        order = np.argsort(key)
        key = key[order]
        place = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
        if place[-1] == len(text) - 1:
            return order
        rank = np.empty_like(rank)
        rank[order] = place
        step *= 2


def repeated(strings: list[bytes]) -> list[np.ndarray]:
    """For each piece, in order of their appearance in the corpus, which of its
    LENGTH-byte strings occur before."""
    ends = np.cumsum([len(s) + 1 for s in strings])
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int64) + len(strings)
    text[ends - 1] = np.arange(len(strings))  # every piece ends in a sign of its own
    order = suffixes(text)
    before = text[order - 1]
    heads = np.concatenate(([0], np.flatnonzero(before[1:] != before[:-1]) + 1))  # runs of the transform
    a, b = order[heads[1:] - 1], order[heads[1:]]
    sample, live = np.zeros(len(heads), np.int64), np.arange(1, len(heads))
    while len(live):  # match lengths at the run heads
        same = text[a] == text[b]
        live, a, b = live[same], a[same] + 1, b[same] + 1
        sample[live] += 1
    # inside a run the match is one shorter than that of the byte before
    reach = np.zeros(len(text), np.int64)
    reach[order[heads]] = order[heads] + sample
    longest = np.maximum.accumulate(reach) - np.arange(len(text))
    groups = np.flatnonzero(longest[order] < LENGTH)  # the suffixes between two of these begin alike
    first = np.repeat(np.minimum.reduceat(order, groups), np.diff(groups, append=len(order)))
    earlier = np.zeros(len(text), bool)
    earlier[order] = first < order
    return [earlier[e - 1 - len(s) : e - LENGTH] for e, s in zip(ends.tolist(), strings)]


def by_minimizer(batches: Iterator[pd.DataFrame], rows_at_once: int = 1) -> Iterator[pd.DataFrame]:
    """The rows of a partition sorted by minimizer, in parts that hold all rows of each of theirs."""
    held, rows = [], 0
    for b in batches:
        if b.empty:
            continue
        last = b.minimizer.to_numpy() == b.minimizer.iloc[-1]
        new_key = not last.all() or bool(held) and held[-1].minimizer.iloc[-1] != b.minimizer.iloc[-1]
        if new_key and rows + len(b) >= rows_at_once:
            yield pd.concat([*held, b[~last]], ignore_index=True)
            held, rows, b = [], 0, b[last]
        held.append(b)
        rows += len(b)
    if held:
        yield pd.concat(held, ignore_index=True)


def _settle(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Pieces that repeat an earlier one (``copy``), and the first of each that
    may share a string with another piece or with itself.

    Rows come sorted by minimizer and are passed on as they come; only the first
    pieces of the present minimizer are held.  If these are more than ``most``,
    they and all later pieces of the minimizer are ``common``."""

    def firsts(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = rows.groupby("minimizer").minimizer.transform("size")
        return rows.assign(copy=False, common=pieces > most)[(pieces > 1) | (rows.strings < 0)]

    def out(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(strings=rows.strings.abs()).drop(columns="piece")

    held, common = None, None
    for b in batches:
        if b.empty:
            continue
        b = pd.concat([held, b], ignore_index=True).drop_duplicates(["minimizer", "piece", "doc_id", "start"])
        last, passed = b.minimizer.iloc[-1], b.minimizer == common
        yield out(b[passed].assign(copy=False, common=True))
        b = b[~passed]
        copy = b.duplicated(["minimizer", "piece"])
        yield out(b[copy].assign(copy=True, common=False))
        first = b[~copy]
        open_ = first.minimizer == last
        if open_.sum() > most:
            common, open_ = last, open_ & False
        yield out(firsts(first[~open_]))
        held = first[open_]
    if held is not None:
        yield out(firsts(held))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges of bytes whose strings occur in an earlier piece."""
    for b in by_minimizer(batches, BLOCK // (2 * LENGTH)):
        rows = []
        for doc, start, found in zip(b.doc_id.tolist(), b.start.tolist(), repeated(b.bytes.tolist())):
            edge = np.flatnonzero(np.diff(found, prepend=False, append=False))
            rows += [(doc, start + i, start + j + LENGTH - 1) for i, j in zip(edge[::2].tolist(), edge[1::2].tolist())]
        yield pd.DataFrame(rows, columns=["doc_id", "start", "stop"], dtype="int64")


def _cut(text: bytes, ranges: list | None) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed and the number of runs removed."""
    if ranges is None:
        return text, 0, 0
    kept, at, spans = [], 0, 0
    stop = -1
    for start, end in sorted((r["start"], r["stop"]) for r in ranges):
        if start > stop:
            kept.append(text[at:start])
            spans += 1
        at = stop = max(stop, end)
    kept = b"".join([*kept, text[at:]])
    return kept, len(text) - len(kept), spans


def common_strings(pieces: DataFrame) -> DataFrame:
    """Every string of the pieces that occurs before, as a range of bytes.

    For minimizers with too many different pieces for one task, as around a
    passage that a large part of the corpus quotes: the strings are grouped one
    by one, and Spark combines equal ones before it moves them."""
    place = F.transform(F.sequence(F.lit(0), F.octet_length("bytes") - LENGTH), lambda i: F.struct(
        (F.col("start") + i).alias("start"), F.xxhash64(F.substring("bytes", i + 1, F.lit(LENGTH))).alias("string")
    ))
    strings = pieces.select("minimizer", "doc_id", F.explode(place).alias("p")).select("minimizer", "doc_id", "p.*")
    first = strings.groupBy("minimizer", "string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    again = strings.join(first.where("n > 1"), ["minimizer", "string"]).where(F.struct("doc_id", "start") > F.col("first"))
    return again.select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))


def numbered_versions(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``, from which the bytes of a text are counted: 0, but for the
    second and later different texts of one id, which follow the first like parts of
    one document.  Only ids and hashes are shuffled to find these."""
    docs = docs.withColumn("version", F.xxhash64("bytes"))
    versions = docs.where("doc_id IS NOT NULL").select("doc_id", "version").distinct()
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("version")) - 1
    later = versions.withColumn("base", place * F.lit(FAR)).where("base > 0")
    return join_small(docs, later, ["doc_id", "version"]).drop("version").fillna(0, ["base"])


def without_repeats(docs: DataFrame, most: int = BLOCK // (2 * LENGTH)) -> DataFrame:
    """One row per document: doc_id, ``kept`` (its remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of runs removed.

    Texts are UTF-8 bytes, null is empty, and earlier means a smaller doc_id or
    an earlier place in the same document.  Rows that repeat an id and its text
    are one document and get the same result; different texts of one id are
    documents of their own, in the order of a hash.  Rows without an id stay whole.
    At most ``most`` different pieces under one minimizer are compared in one
    task; where there are more, Spark groups their strings instead.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("bytes"))
    docs = numbered_versions(docs)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            place = np.cumsum([len(t) for t in b.bytes]) // CHUNK
            for _, part in b.groupby(place):
                minimizer, piece, text, start, strings, loops = pieces(part.bytes.tolist())
                doc = part.doc_id.to_numpy()[text]
                strings = np.where(loops, -strings, strings)
                yield pd.DataFrame({"minimizer": minimizer, "piece": piece, "doc_id": doc, "start": start + part.base.to_numpy()[text], "strings": strings})

    long = docs.where((F.octet_length("bytes") >= LENGTH) & F.col("doc_id").isNotNull())
    filed = long.mapInPandas(file, PIECE).repartition("minimizer").sortWithinPartitions("minimizer", "doc_id", "start")
    settled = saved(filed.mapInPandas(
        lambda batches: _settle(batches, most), "minimizer long, doc_id long, start long, strings int, copy boolean, common boolean"
    ))

    base = F.col("start") - F.col("start") % FAR

    def fetched(rows: DataFrame) -> DataFrame:
        """Pieces with their bytes."""
        by_document = rows.groupBy("doc_id", base.alias("base")).agg(F.collect_list(F.struct("minimizer", "start", "strings")).alias("p"))
        return docs.join(by_document, ["doc_id", "base"]).select("doc_id", "base", "bytes", F.explode("p").alias("p")).select(
            "p.minimizer", "doc_id", "p.start",
            F.substring("bytes", (F.col("p.start") - F.col("base")).cast("int") + 1, F.col("p.strings") + LENGTH - 1).alias("bytes"),
        )

    compared = (
        fetched(settled.where("NOT copy AND NOT common")).repartition("minimizer").sortWithinPartitions("minimizer", "doc_id", "start")
        .mapInPandas(_compare, "doc_id long, start long, stop long")
    )
    copies = settled.where("copy").select("doc_id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("stop"))
    found = copies.unionByName(compared)
    if not settled.where("common").isEmpty():
        found = found.unionByName(common_strings(fetched(settled.where("common"))))
    own = F.struct((F.col("start") % FAR).alias("start"), (F.col("stop") % FAR).alias("stop"))
    ranges = found.distinct().groupBy("doc_id", base.alias("base")).agg(F.collect_list(own).alias("ranges"))

    cut = F.pandas_udf(
        lambda b, r: pd.DataFrame([_cut(*x) for x in zip(b, r)], columns=["kept", "n_removed", "n_spans"]),
        "kept binary, n_removed long, n_spans long",
    )
    out = docs.join(ranges, ["doc_id", "base"], "left").select("doc_id", F.octet_length("bytes").cast("long").alias("n_bytes"), cut("bytes", "ranges").alias("c"))
    return out.select("doc_id", "c.kept", "n_bytes", "c.n_removed", "c.n_spans")
