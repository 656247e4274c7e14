"""Batches of documents of similar length, with the least padding.

A batch is padded to the length of its bucket.  The bucket boundaries come
from the histogram of all lengths by dynamic programming; inside a bucket,
batches are filled up to a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.common import saved

#: Words, numbers and single other signs: a count of tokens that needs no vocabulary.
TOKEN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]"


def token_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(TOKEN)).cast("long")


def cell(length: Column) -> Column:
    """``length`` rounded up to nine significant bits, which bounds the number
    of histogram cells by 256 for each doubling of the length."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - 8, F.lit(0)))
    return (F.ceil(length / step) * step).cast("long")


def boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """At most ``buckets`` upper lengths (ascending, the last is the longest)
    that minimise the padded total over a histogram sorted by length."""
    edge, below = np.array(lengths, np.float64), np.concatenate(([0], np.cumsum(np.array(counts, np.float64))))
    n = len(lengths)
    best = np.concatenate(([0.0], np.full(n, np.inf)))
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        new[0] = 0
        for j in range(1, n + 1):
            cost = best[:j] + edge[j - 1] * (below[j] - below[:j])
            cut[j] = np.argmin(cost)
            new[j] = cost[cut[j]]
        best = new
        cuts.append(cut)
    out, j = [], n
    for cut in reversed(cuts):
        if j:
            out.append(lengths[j - 1])
            j = int(cut[j])
    return out[::-1]


def pack(
    docs: DataFrame, tokens: Column | None = None, budget: int = 32_768, buckets: int = 16, rows_per_shard: int = 50_000
) -> DataFrame:
    """One row per document: doc_id, ``n_tokens``, ``bucket_tokens`` (the length
    it is padded to) and ``batch_id``.

    The documents of a batch, padded, hold at most ``budget`` tokens; a longer
    document is a batch of its own.  No document is split or left out: null and
    empty texts have zero tokens, and repeated rows are packed each.  A large
    bucket is filled in shards of about ``rows_per_shard`` documents, each with
    at most one batch that is not full.
    """
    sized = saved(docs.select("doc_id", (token_count("text") if tokens is None else tokens.cast("long")).alias("n_tokens")))
    sized = sized.withColumn("cell", cell(F.col("n_tokens")))
    cells = sized.groupBy("cell").count().orderBy("cell").collect()
    if not cells:
        return sized.select("doc_id", "n_tokens", F.col("cell").alias("bucket_tokens"), F.lit("").alias("batch_id"))
    tops = boundaries([r["cell"] for r in cells], [r["count"] for r in cells], buckets)
    rows, low = [], -1
    for top in tops:
        rows.append(sum(r["count"] for r in cells if low < r["cell"] <= top))
        low = top
    bucket = F.lit(len(tops) - 1)
    for i in reversed(range(len(tops) - 1)):
        bucket = F.when(F.col("cell") <= tops[i], i).otherwise(bucket)
    shards = F.lit([-(-n // rows_per_shard) for n in rows])
    placed = sized.withColumn("bucket", bucket)
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("doc_id", "n_tokens"), shards[F.col("bucket")]))
    place = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("n_tokens", "doc_id")) - 1
    room = F.lit([max(1, budget // max(1, top)) for top in tops])[F.col("bucket")]
    return placed.select(
        "doc_id",
        "n_tokens",
        F.lit(tops)[F.col("bucket")].cast("long").alias("bucket_tokens"),
        F.concat_ws("-", "bucket", "shard", F.floor(place / room)).alias("batch_id"),
    )
