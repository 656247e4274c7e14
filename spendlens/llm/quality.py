"""Quality rules: fixed limits, then robust multivariate outliers.

Every text is described by a few counts.  Documents beyond the fixed limits
fail.  The others are compared with those of their language and source: the counts
become a vector of five statistics, whose centre and covariance come from the
minimum covariance determinant (the part of the group that lies closest
together), and documents at a large Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.tables import join_small
from spendlens.llm.common import WORD_SPACE, saved

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Variances for the first core, for the statistics in their order.
PRIOR = [2.0, 0.05, 0.01, 0.5, 0.04]
#: Variances added to those of every group, whatever its size. Most clean texts
#: repeat nothing and hold no symbols, so a group's own rows may leave no room for
#: those that do: these allow about five repeated lines, a repeated passage within
#: the fixed limits, or 7% symbols.
FLOOR = [0.5, 0.01, 0.002, 0.1, 0.04]
#: A chi-square value with five degrees of freedom is above this once in a million times.
CUTOFF = 35.9
#: The share of a group that the estimate rests on, and the factor by which the
#: covariance of that innermost share of a normal distribution is too small.
CORE, CORE_SCALE = 0.75, 1.41


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The COUNTS of one text; zeros for null."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    repeated = 0
    if n > 8:
        number: dict[bytes, int] = {}
        run = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
        for width in (1, 2, 4):  # numbers for runs of 2, 4 and 8 words
            run = np.unique(run[:-width] * (run.max() + 1) + run[width:], return_inverse=True)[1]
        again = np.bincount(run)[run] > 1
        repeated = int(np.count_nonzero(np.convolve(again, np.ones(8))) if again.any() else 0)
    return n, len(text) - sum(map(text.count, WORD_SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def statistics() -> list[Column]:
    """Length, word length, and the shares of symbols, repeated lines and repeated words."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.log(F.greatest("word_chars", F.lit(1)) / words),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.log1p("n_dup_lines"),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def _shapes(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance from the sums over each group's core."""
    p = len(PRIOR)
    upper = np.triu_indices(p)
    for g in groups:
        rows = []
        for lang, source, n, sums in zip(g.lang, g.source, g.n, g.sums):
            mean, square = np.array(sums[:p]) / n, np.zeros((p, p))
            square[upper] = sums[p:]
            square = np.triu(square) + np.triu(square, 1).T
            cov = (square / n - np.outer(mean, mean)) * CORE_SCALE + np.diag(FLOOR)
            rows.append((lang, source, mean.tolist(), np.linalg.inv(cov).ravel().tolist()))
        yield pd.DataFrame(rows, columns=["lang", "source", "centre", "inverse"])


def distance() -> Column:
    """Squared Mahalanobis distance of x1..x5 to the joined centre."""
    p = range(len(PRIOR))
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in p]
    return sum((off[i] * off[j] * F.col("inverse")[i * len(PRIOR) + j] for i in p for j in p), F.lit(0.0))


def outliers(counts: DataFrame, steps: int = 5) -> DataFrame:
    """``counts`` (lang, source, the COUNTS and ``base_failed`` of each document)
    with ``distance``, the squared Mahalanobis distance to its language and source.

    Documents that failed the fixed limits shape no estimate and have no distance.

    Each step takes the core of every group, the CORE share of its documents
    nearest to the present centre, and estimates centre and covariance from it.
    The core is cut at steps of a logarithmic scale of distances, so a step
    needs only sums per group and cut, however large the group.
    """
    p = range(len(PRIOR))
    rows = counts
    for i, x in enumerate(statistics()):
        rows = rows.withColumn(f"x{i}", x)
    rows = saved(rows)
    passed = rows.where("NOT base_failed")
    products = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in p for j in p if i <= j]
    sums = F.array(*[F.sum(f"x{i}") for i in p], *products).alias("sums")
    n_sums = len(products) + len(PRIOR)
    total = F.array(*[F.sum(F.col("sums")[k]) for k in range(n_sums)]).alias("sums")

    medians = passed.groupBy("lang", "source").agg(*[F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in p])
    flat = [1 / PRIOR[i] if i == j else 0.0 for i in p for j in p]
    shape = saved(
        medians.select("lang", "source", F.array(*[F.col(f"m{i}") for i in p]).alias("centre"), F.lit(flat).alias("inverse"))
    )
    for _ in range(steps):
        ring = F.floor(8 * F.log2(distance() + 1e-3)).alias("ring")
        rings = join_small(passed, shape, ["lang", "source"], "inner").groupBy("lang", "source", ring).agg(F.count("*").alias("n"), sums)
        inner = "sum(n) OVER (PARTITION BY lang, source ORDER BY ring ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n"
        core = (
            rings.selectExpr("*", f"{inner} AS inside", "sum(n) OVER (PARTITION BY lang, source) AS size")
            .where(F.col("inside") < CORE * F.col("size"))
            .groupBy("lang", "source").agg(F.sum("n").alias("n"), total)
        )
        shape = saved(core.mapInPandas(_shapes, "lang string, source string, centre array<double>, inverse array<double>"))
    far = F.when(~F.col("base_failed"), distance())
    return join_small(rows, shape, ["lang", "source"]).withColumn("distance", far).drop("centre", "inverse", *[f"x{i}" for i in p])


def quality_verdicts(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """One row per document: doc_id, the five COUNTS, ``base_failed``,
    ``distance`` and ``kept``.

    A document fails the fixed limits with fewer than 20 words, or with over
    30% of its words in passages of eight words that it holds twice.  Null
    texts count as empty, and a null language or source is a group of its own.
    """
    counted = F.pandas_udf(
        lambda s: pd.DataFrame([text_counts(x) for x in s], columns=COUNTS, dtype="int64"), ", ".join(f"{c} long" for c in COUNTS)
    )
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    counts = docs.select("doc_id", *group, counted("text").alias("c")).select("doc_id", "lang", "source", "c.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    near = F.coalesce(F.col("distance") <= cutoff, F.lit(False))
    return outliers(counts.withColumn("base_failed", failed)).select("doc_id", *COUNTS, "base_failed", near.alias("kept"), "distance")
