"""Split, sample, shuffle and augmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import augment, sampling
from spendlens.plans.preparation import examples_table, lines
from spendlens.sources.tables import read_table


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.holdout_split(examples_table(spark, data_dir).select("example_id"), seed).select(
        "example_id", "assigned_split"
    )


def shuffle_examples(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.shuffle_examples(examples_table(spark, data_dir).select("example_id"), seed)


def group_holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.group_holdout_split(lines(spark, data_dir), seed).select("ledger_row", "purpose_key", "split")


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 1700, seed: int = 42) -> DataFrame:
    rows = lines(spark, data_dir).where(F.col("amount_clean").isNotNull())
    return sampling.stratified_sample(rows, n, seed).select("ledger_row", "CATEGORY")


def inject_high_risk(spark: SparkSession, data_dir: str, n: int = 300, seed: int = 42) -> DataFrame:
    return augment.inject_high_risk(lines(spark, data_dir), n, seed)


def inject_anomalies(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return augment.inject_anomalies(read_table(spark, data_dir, "spend_transactions"), seed)
