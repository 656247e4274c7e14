"""Names that hold one of many patterns, without comparing each with each.

Every name is listed under its pieces of up to three letters, and every pattern
is looked up under the piece of it that fewest names have.  Only names found
there are compared with the pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import restricted_match
from spendlens.functions.tables import collect_bounded, join_small
from spendlens.policy import Policy

PIECE = 3


def pieces(text: Column, size: int) -> Column:
    """All stretches of ``size`` letters, each once."""
    starts = F.sequence(F.lit(1), F.length(text) - (size - 1))
    found = F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))
    return F.when(F.length(text) >= size, F.array_distinct(found)).otherwise(F.array().cast("array<string>"))


def names_and_patterns(names: DataFrame, patterns: DataFrame) -> DataFrame:
    """Every distinct ``name`` of ``names``' only column with each ``pattern`` of
    ``patterns``' only column that it holds.  An empty pattern is part of every name."""
    name, pattern = F.col("name"), F.col("pattern")
    names, patterns = names.toDF("name").distinct(), patterns.toDF("pattern").where("pattern IS NOT NULL").distinct()
    listed = names.select("name", F.explode(F.concat(F.array(F.lit("")), *[pieces(name, k) for k in range(1, PIECE + 1)])).alias("piece"))
    of_pattern = F.when(F.length(pattern) < PIECE, F.array(pattern)).otherwise(pieces(pattern, PIECE))
    # a pattern with a piece that no name has is in no name
    counts = listed.groupBy("piece").agg(F.count("*").alias("n"))
    wanted = patterns.select("pattern", F.explode(of_pattern).alias("piece")).join(counts, "piece", "left")
    rarest = wanted.groupBy("pattern").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece")).alias("rarest"))
    sought = rarest.where("rarest.n > 0").select("pattern", "rarest.piece")
    return listed.join(sought, "piece").where(F.contains(name, pattern)).select("name", "pattern")


def names_with_patterns(names: DataFrame, patterns: DataFrame) -> DataFrame:
    """The distinct names that hold some pattern."""
    return names_and_patterns(names, patterns).select("name").distinct()


def mark_restricted(df: DataFrame, name: str, policy: Policy, out: str) -> DataFrame:
    """``df`` with ``out``: whether the column ``name`` holds the name of a
    restricted vendor, in any case.  A null counts as empty text.

    Short lists are part of the plan.  A long one stays a table and is matched
    through its pieces; a stream, which cannot be grouped by name, reads it once.
    """
    if policy.restricted_table is None:
        return df.withColumn(out, restricted_match(F.col(name), policy.restricted_vendors))
    patterns = policy.restricted_table.select(F.lower("vendor_pattern").alias("pattern"))
    if df.isStreaming:
        known = collect_bounded(patterns.where("pattern IS NOT NULL").distinct(), 1_000_000, "restricted vendor list of a stream")
        return df.withColumn(out, restricted_match(F.col(name), [r[0] for r in known]))
    lowered = F.lower(F.coalesce(F.col(name), F.lit("")))
    hits = names_with_patterns(df.select(lowered), patterns).select(F.col("name").alias("_name"), F.lit(True).alias(out))
    return join_small(df.drop(out).withColumn("_name", lowered), hits, "_name").drop("_name").fillna(False, [out])
