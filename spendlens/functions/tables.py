"""Small-table handling and shared working folders.

Dimension tables (policy lists, crosswalks, per-category statistics) are
broadcast only after their size has been checked; larger ones are joined the way
Spark plans it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


class TooLarge(ValueError):
    pass


def collect_bounded(df: DataFrame, max_rows: int, what: str = "table") -> list:
    """Collect at most ``max_rows`` rows; raise when the table is larger."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLarge(f"{what} has more than {max_rows} rows")
    return rows


def small_copy(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``df`` and whether it has at most ``max_rows`` rows.

    No more than ``max_rows`` + 1 rows are computed for the check and written to
    the shared checkpoint folder; a small result is then read from there.
    """
    ensure_checkpoint_dir(df.sparkSession)
    saved = df.limit(max_rows + 1).checkpoint(eager=True)
    small = saved.count() <= max_rows
    return (saved if small else df), small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, which is broadcast if its size has been
    checked to allow it; otherwise Spark plans the join."""
    copy, is_small = small_copy(small, max_rows)
    return big.join(F.broadcast(copy) if is_small else copy, on, how)


def attach_small(big: DataFrame, small: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Left-join ``cols`` of ``small`` to ``big`` on ``key``, NULL keys matching."""
    other = small.select(F.col(key).alias("_attach_key"), *cols)
    return join_small(big, other, F.col(key).eqNullSafe(F.col("_attach_key")), "left").drop("_attach_key")


def keep_matching(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Rows of ``big`` whose ``key`` equals some ``small`` key."""
    return join_small(big, small.select(key).distinct(), key, "left_semi")


def distinct_rows(df: DataFrame, long_text: str = "description") -> DataFrame:
    """Rows that differ in some column.  The long text is compared, and
    returned, as its SHA-256 digest, so that it is never shuffled."""
    return (df.withColumn(long_text, F.sha2(long_text, 256)) if long_text in df.columns else df).distinct()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local-mode session without one gets
    a private folder, a cluster session must name a shared one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="spendlens-")
    sc.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
