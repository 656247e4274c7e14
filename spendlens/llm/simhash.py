"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; documents whose fingerprints differ in
few bits are linked, and linked documents form a component.

Equal fingerprints are merged before the search.  Two fingerprints that differ
in at most ``r`` bits agree on at least two of ``r + 2`` blocks of bits, so
every pair of blocks gives shards in which all links lie.  Each shard builds a
BK-tree, whose children are keyed by their Hamming distance to the parent, and
a search follows only the edges that can lead to a fingerprint in the radius.
A subtree whose nodes already belong to the searcher's component is skipped, so
a large group of near copies costs about as much as its number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.common import connected, saved

#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 without a word.

    ASCII letters are lower-cased.  A bit is 1 if it is set in over half of the
    hashes of all shingles, repeated ones included.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    set_bits = np.zeros((8, 8), np.int64)  # by place in the byte, then byte
    for at in range(0, n, CHUNK):
        spans = zip(starts[at : min(n, at + CHUNK)].tolist(), last[at : at + CHUNK].tolist(), strict=True)
        h = np.array([digest(joined[s:e], 42) for s, e in spans], np.uint64)
        ones = (h[:, None] >> np.arange(8, dtype=np.uint64)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(ones, np.arange(0, len(h), 255), axis=0)  # a byte holds a count up to 255
        set_bits += sums.astype("<u8").view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * set_bits.T > n).astype(np.uint8)
    return int(np.packbits(bits, axis=1, bitorder="little").reshape(8).view("<i8")[0])


def shard_links(prints: list[int], nodes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the components of one shard: each node with the first
    node of its component.  ``prints`` are distinct."""
    group, children = list(range(len(prints))), [{} for _ in prints]

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for new in range(1, len(prints)):
        own, stack = prints[new], [0]
        while stack:
            at = stack.pop()
            apart = (own ^ prints[at]).bit_count()
            if apart <= radius:
                x, y = top(new), top(at)
                group[max(x, y)] = min(x, y)
            linked = top(new) == top(at)
            for edge, child in children[at].items():
                # what lies behind an edge within the radius is linked to this node already
                if abs(edge - apart) <= radius and not (linked and edge <= radius):
                    stack.append(child)
        at = 0
        while (child := children[at].get(apart := (own ^ prints[at]).bit_count())) is not None:
            at = child
        children[at][apart] = new
    return [(nodes[top(i)], nodes[i]) for i in range(len(nodes)) if top(i) != i]


def _search(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links of all shards of a partition that is sorted by shard."""
    held: list[pd.DataFrame] = []

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        shard = rows.shard.to_numpy()
        same = np.concatenate(([False], shard[1:] == shard[:-1], [False]))
        rows = rows[same[1:] | same[:-1]]  # a fingerprint alone in its shard has no link here
        shard = rows.shard.to_numpy()
        cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(rows)]
        prints, nodes = (rows.print.to_numpy().astype(np.uint64)).tolist(), rows.node.tolist()
        found = [x for i, j in zip(cuts, cuts[1:]) if j > i for x in shard_links(prints[i:j], nodes[i:j], radius)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    for rows in batches:
        if rows.empty:
            continue
        tail = rows.shard.to_numpy() == rows.shard.iloc[-1]
        if not tail.all() or held and held[-1].shard.iloc[-1] != rows.shard.iloc[-1]:
            yield links(pd.concat([*held, rows[~tail]], ignore_index=True))
            held = []
        held.append(rows[tail])
    if held:
        yield links(pd.concat(held, ignore_index=True))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.

    A null or empty text has fingerprint zero and is linked like any other.
    Repeated rows stay.  A null id gets the component of its fingerprint, which
    is null if no document with an id belongs to it.
    """
    prints = F.pandas_udf(lambda s: pd.Series([fingerprint(x, shingle) for x in s], dtype="int64"), "long")
    docs = saved(docs.select(F.col(key).cast("long").alias("id"), prints(F.col(text)).alias("print")))
    nodes = docs.where("id IS NOT NULL").groupBy("print").agg(F.min("id").alias("node"))

    n = max_bits + 2
    cuts = [64 * i // n for i in range(n + 1)]
    block = [F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
    shards = [
        F.shiftleft(F.shiftleft(block[i], cuts[j + 1] - cuts[j]).bitwiseOR(block[j]), 8).bitwiseOR(F.lit(k).cast("long"))
        for k, (i, j) in enumerate(combinations(range(n), 2))
    ]
    links = (
        nodes.select("print", "node", F.explode(F.array(*shards)).alias("shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", "node")
        .mapInPandas(lambda batches: _search(batches, max_bits), "a long, b long")
    )
    groups = nodes.join(connected(links).withColumnRenamed("node", "n"), F.col("node") == F.col("n"), "left")
    groups = groups.select(F.col("print").alias("p"), F.coalesce("component", "node").alias("component_id"))
    return docs.join(groups, F.col("print") == F.col("p"), "left").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
