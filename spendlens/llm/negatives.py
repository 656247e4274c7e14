"""Hard negatives for training embeddings, by exact search in a hyperplane tree.

A row's score for an anchor is the inner product of the two vectors, in whole
numbers.  An anchor's positives are its best rows of the same label; its hard
negatives are rows of other labels that score almost as high as a positive.

A tree splits the rows by the nearest of several split points at every node,
and keeps for each split point the least and greatest distance to the rows of
every subtree beside it.  A window of scores is a ring of distances around the
anchor, since one more coordinate gives all rows the same length; subtrees
whose ranges miss the ring are left out.  The other leaves are searched
exactly.  Split points come from a sample of bounded size, ranges and leaves from all rows.

Leaves are dealt to parts of bounded size.  A part's rows stay in one task,
past which the anchors that need the part are streamed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.common import saved

#: Split points of a node, and sampled rows below which a node is a leaf.
FAN, LEAF = 8, 32

#: Scores computed at a time.
CELLS = 1 << 22

NONE = np.iinfo(np.int64).min + 1  # its negative is a number too


def matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat, size = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = np.floor(scale * flat)
    return out


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < 2.0**53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return (whole[0] @ whole[1].T).astype(np.int64)  # beyond 64 bits this is an error, not a wrong score


@dataclass
class Node:
    """``points`` are the split points with their last coordinate; ``low`` and
    ``high`` [i, j] are the distances from point i to the rows of child j."""

    points: np.ndarray
    children: list = field(default_factory=list)  # nodes, or numbers of leaves
    low: np.ndarray = None
    high: np.ndarray = None

    def __post_init__(self):
        shape = (len(self.points), len(self.points))
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    """``length`` is the greatest length of all vectors, to which the last coordinate fills each one up."""

    def __init__(self, sample: np.ndarray, length: float):
        self.length, self.nodes, self.leaves = length, [], 0
        self.top = self.grown(self.raised(sample))

    def raised(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack((rows, np.sqrt(np.maximum(self.length**2 - (rows * rows).sum(1), 0))))

    def grown(self, rows: np.ndarray) -> Node | int:
        points = rows[:1]
        while len(rows) > LEAF and len(points) < FAN:
            far = distance(rows, points).min(axis=1)  # the next split point is far from all others
            if far.max() <= 1e-6 * (1 + self.length):
                break
            points = np.vstack((points, rows[far.argmax()]))
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        node, near = Node(points), distance(rows, points).argmin(axis=1)
        self.nodes.append(node)
        node.children = [self.grown(rows[near == j]) for j in range(len(points))]
        return node

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row; widens the ranges on its way.

        The nearest point is found in whole numbers, so that a row comes to the same leaf every time."""
        leaf, todo, raised = np.zeros(len(rows), np.int32), [(self.top, np.arange(len(rows)))], self.raised(rows)
        while todo:
            node, own = todo.pop()
            if not isinstance(node, Node):
                leaf[own] = node
                continue
            apart, points = distance(raised[own], node.points), node.points[:, :-1]
            near = (np.diag(scores(points, points)) - 2 * scores(rows[own], points)).argmin(axis=1)
            for j, child in enumerate(node.children):
                if (mine := near == j).any():
                    node.low[:, j] = np.minimum(node.low[:, j], apart[mine].min(axis=0))
                    node.high[:, j] = np.maximum(node.high[:, j], apart[mine].max(axis=0))
                    todo.append((child, own[mine]))
        return leaf

    def reach(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that rows of each leaf can have for each anchor."""
        base = (anchors * anchors).sum(1)[:, None] + self.length**2
        flat = np.column_stack((anchors, np.zeros(len(anchors))))
        near, far = np.full((2, len(anchors), self.leaves), np.inf)
        slack, todo = 1e-6 * (1 + self.length), [(self.top, np.zeros(len(anchors)), np.full(len(anchors), np.inf))]
        while todo:
            node, least, most = todo.pop()
            if not isinstance(node, Node):
                near[:, node], far[:, node] = least, most
                continue
            apart = distance(flat, node.points)
            for j, child in enumerate(node.children):
                if node.high[0, j] < 0:
                    continue  # no row came here
                closest = np.maximum(apart - node.high[:, j], node.low[:, j] - apart).max(axis=1) - slack
                farthest = (apart + node.high[:, j]).min(axis=1) + slack
                todo.append((child, np.maximum(least, closest), np.minimum(most, farthest)))
        with np.errstate(invalid="ignore"):
            return (base - far**2) / 2, (base - near**2) / 2


def first(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest values of each row, without those that are NONE; of equal ones the leftmost."""
    if values.shape[1] > k:
        values = np.where(values >= -np.partition(-values, k - 1, axis=1)[:, k - 1 : k], values, NONE)
    row, column = np.nonzero(values > NONE)
    order = np.lexsort((column, -values[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def best_in_part(rows: dict, anchors: dict, k: int, share: tuple[int, int]) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor's place, number of its window, row's place, score) of the best ``k`` rows of every window.

    Without windows an anchor looks for its positives."""
    found = [np.concatenate(c) for c in zip(*_best_in_leaves(rows, anchors, k, share), strict=True)]
    if not found:
        return
    anchor, window, row, score = found
    order = np.lexsort((rows["id"][row], -score, window, anchor))
    group = (anchor * (window.max() + 1) + window)[order]
    order = order[np.arange(len(order)) - np.searchsorted(group, group) < k]
    yield anchor[order], window[order], row[order], score[order]


def _best_in_leaves(rows: dict, anchors: dict, k: int, share: tuple[int, int]) -> Iterator[tuple[np.ndarray, ...]]:
    """The same for every leaf of the part by itself."""
    for leaf in np.unique(rows["leaf"]).tolist():
        own = np.flatnonzero(rows["leaf"] == leaf)
        here = np.flatnonzero([leaf in leaves for leaves in anchors["leaves"]])
        for at in range(0, len(here), max(1, CELLS // len(own))):
            some = here[at : at + max(1, CELLS // len(own))]
            found = scores(anchors["v"][some], rows["v"][own])
            same = anchors["label"][some][:, None] == rows["label"][own]
            for window in range(max([len(anchors["tops"][i]) for i in some], default=0) or 1):
                if any(len(anchors["tops"][i]) for i in some):
                    top = np.array([t[window] if len(t := anchors["tops"][i]) > window else NONE for i in some])[:, None]
                    fits = ~same & (found <= top) & (share[1] * found >= share[0] * top)
                else:
                    fits = same & (anchors["id"][some][:, None] != rows["id"][own])
                i, j = first(np.where(fits, found, NONE), k)
                yield some[i], np.full(len(i), window, np.int64), own[j], found[i, j]


FOUND = "anchor long, twin long, window int, id long, score long"


def searched(width: int, scale: float, k: int, share: tuple[int, int]):
    """The search of a partition whose parts follow each other, each with its rows first."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, rows = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            number = table["part"].to_numpy()
            cuts = np.flatnonzero(np.append(True, number[1:] != number[:-1])).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(number)], strict=True):
                if number[a] != part:
                    part, held, rows = number[a], [], None
                some = table.slice(a, b - a)
                split = b - a - int(np.count_nonzero(some["is_anchor"].to_numpy(zero_copy_only=False)))
                if split:
                    held.append(some.slice(0, split))
                if split == b - a or not held:
                    continue
                if rows is None:
                    whole = pa.concat_tables(held).sort_by("id")
                    rows = {c: whole[c].to_numpy() for c in ("id", "label", "leaf")} | {"v": matrix(whole["v"], width, scale)}
                some = some.slice(split)
                anchors = {c: some[c].to_numpy() for c in ("id", "twin", "label")} | {"v": matrix(some["v"], width, scale)}
                anchors |= {c: some[c].to_pylist() for c in ("tops", "leaves")}
                for i, window, j, score in best_in_part(rows, anchors, k, share):
                    columns = [anchors["id"][i], anchors["twin"][i], window.astype(np.int32), rows["id"][j], score]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "twin", "window", "id", "score"])

    return parts


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    share: tuple[int, int] = (80, 100),
    scale: float = 256.0,
    sample: int = 4096,
    part_rows: int = 1 << 15,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label,
    the best ``negatives`` rows of other labels whose score is at most that of the
    positive and at least ``share`` of it: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    ``rows`` and ``anchors`` have ``vec_id``, ``label`` (whole numbers) and
    ``embedding``; anchors are meant to be some of the rows.  Components count as
    floor(scale * x).  Equal scores are ordered by ``vec_id``.  Rows without an
    id, a label or a vector, or with a null or non-finite component, take no part.
    Shorter vectors are filled up with zeros.  A row is no positive of anchors with
    its own id; of repeated rows each counts.  ``sample`` bounds the rows from which
    split points are taken; every row is searched.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return df.where("vec_id IS NOT NULL AND label IS NOT NULL").where(finite).select(
            F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("v")
        )

    spark, rows, anchors = rows.sparkSession, usable(rows), usable(anchors)
    anchors = anchors.withColumn("twin", F.xxhash64("label", "v"))  # tells apart anchors that share an id
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + F.floor(x.cast("double") * scale).cast("double") * F.floor(x.cast("double") * scale))
    width, longest = rows.unionByName(anchors.drop("twin")).agg(F.max(F.size("v")), F.max(square)).first()
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()
    known = matrix(chosen["v"], width or 0, scale)
    known_ids, known_labels = chosen["id"].to_numpy(), chosen["label"].to_numpy()
    tree = Tree(known if len(known) else np.zeros((1, width or 0)), float(np.sqrt(longest or 0)))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of each leaf, and the ranges of each node, of one partition."""
        sizes = np.zeros(tree.leaves, np.int64)
        for batch in batches:
            sizes += np.bincount(tree.leaf_of(matrix(batch["v"], width, scale)), minlength=tree.leaves)
        spans = [(-1, i, 0, float(n), float(n)) for i, n in enumerate(sizes.tolist()) if n]
        for at, node in enumerate(tree.nodes):
            spans += [(at, i, j, node.low[i, j], node.high[i, j]) for i, j in np.argwhere(node.high >= 0).tolist()]
        columns = list(zip(*spans, strict=True)) or [()] * 5
        types = [pa.int32()] * 3 + [pa.float64()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["node", "i", "j", "low", "high"])

    spans = rows.select("v").mapInArrow(measured, "node int, i int, j int, low double, high double").groupBy("node", "i", "j")
    sizes = np.zeros(tree.leaves, np.int64)
    for node, i, j, low, high, total in spans.agg(F.min("low"), F.max("high"), F.sum("low")).collect():
        if node < 0:
            sizes[i] = int(total)
        else:
            tree.nodes[node].low[i, j], tree.nodes[node].high[i, j] = low, high

    # small leaves share a part, large ones are dealt to several
    pieces = np.maximum(1, -(-sizes // part_rows))
    part, filled, begins = 0, 0, []
    for n, size in zip(pieces.tolist(), sizes.tolist(), strict=True):
        if filled and (n > 1 or filled + size > part_rows):
            part, filled = part + 1, 0
        begins.append(part)
        part, filled = (part + n, 0) if n > 1 else (part, filled + size)
    begins = np.array(begins)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(matrix(batch["v"], width, scale))
            ids = batch["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            number = (begins[leaf] + ids.astype(np.int64) % pieces[leaf]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(number)], [*batch.schema.names, "leaf", "part"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor, once for every part with leaves that its windows reach."""
        for batch in batches:
            v, tops = matrix(batch["v"], width, scale), batch["tops"].to_pylist()
            for at in range(0, len(v), 1024):
                own = v[at : at + 1024]
                least, most = tree.reach(own)
                if all(tops[at : at + 1024]):
                    windows = [(min(share[0] * t / share[1] for t in ts), max(ts)) for ts in tops[at : at + 1024]]
                else:  # positives score at least what the sample's do
                    labels, ids = (batch[c].to_numpy()[at : at + 1024, None] for c in ("label", "id"))
                    found = np.where((labels == known_labels) & (ids != known_ids), own @ known.T, -np.inf)
                    enough = found.shape[1] >= positives
                    floor = np.partition(found, -positives, axis=1)[:, -positives] if enough else np.full(len(own), -np.inf)
                    windows = [(f, np.inf) for f in floor.tolist()]
                low, high = np.array(windows).T[:, :, None]
                reached = (sizes > 0) & (most >= low) & (least <= high)
                places, parts, leaves = [], [], []
                for i, hit in enumerate(reached):
                    by_part: dict[int, list[int]] = {}
                    for leaf in np.flatnonzero(hit).tolist():
                        for p in range(begins[leaf], begins[leaf] + pieces[leaf]):
                            by_part.setdefault(p, []).append(leaf)
                    places += [at + i] * len(by_part)
                    parts += by_part
                    leaves += by_part.values()
                some = batch.take(pa.array(places, pa.int64()))
                added = [pa.array(parts, pa.int32()), pa.array(leaves, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*some.columns, *added], [*some.schema.names, "part", "leaves"])

    kind = dict(rows.dtypes)["v"]
    empty = "CAST(array() AS array<{}>)".format
    dealt = rows.mapInArrow(placed, f"id long, label long, v {kind}, leaf int, part int").selectExpr(
        "part", "false AS is_anchor", "id", "label", "v", "leaf", "0L AS twin", f"{empty('bigint')} AS tops", f"{empty('int')} AS leaves"
    )

    def search(queries: DataFrame, k: int) -> DataFrame:
        """The best ``k`` rows of each of the anchors' windows."""
        queries = queries.select("id", "label", "v", "twin", "tops").mapInArrow(
            sent, f"id long, label long, v {kind}, twin long, tops array<long>, part int, leaves array<int>"
        )
        both = dealt.unionByName(queries.selectExpr("part", "true AS is_anchor", "id", "label", "v", "-1 AS leaf", "twin", "tops", "leaves"))
        found = both.repartition("part").sortWithinPartitions("part", "is_anchor").mapInArrow(searched(width, scale, k, share), FOUND)
        best = Window.partitionBy("anchor", "twin", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    if not len(known):
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    own = search(anchors.withColumn("tops", F.expr(empty("bigint"))), positives)
    listed = own.groupBy("anchor", "twin").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    # at most ``positives`` entries an anchor
    queries = anchors.join(listed, (F.col("id") == F.col("anchor")) & (anchors.twin == listed.twin)).select(
        "id", "label", "v", anchors.twin, F.col("positives.score").alias("tops"), "positives"
    )
    queries = saved(queries)
    found = search(queries, negatives)
    pairs = found.join(queries.select(F.col("id").alias("anchor"), "twin", "positives"), ["anchor", "twin"])
    of = F.col("positives")[F.col("window")]
    return pairs.select(
        F.col("anchor").alias("anchor_id"), of["id"].alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), of["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
