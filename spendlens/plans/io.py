"""Round-trip jobs: write a table with the library's sinks and read it back.

Output folders are created under the session's shared checkpoint folder
(``spark.checkpoint.dir``), one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens import schemas
from spendlens.functions.tables import shared_dir
from spendlens.operators import detect
from spendlens.plans.detection import labelled, summary_of, transactions
from spendlens.plans.preparation import examples_table
from spendlens.sources import readers, writers


def write_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or shared_dir(spark, "write_transactions")
    writers.write_transactions(transactions(spark, data_dir), f"{root}/csv", f"{root}/parquet")
    return writers.read_transactions_csv(spark, f"{root}/csv")


def write_flagged(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or shared_dir(spark, "write_flagged")
    writers.write_flagged(detect.flagged_transactions(labelled(spark, data_dir)), f"{root}/flagged")
    return writers.read_flagged(spark, f"{root}/flagged")


def write_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or shared_dir(spark, "write_examples")
    writers.write_examples(examples_table(spark, data_dir), f"{root}/examples")
    back = readers.read_examples(spark, f"{root}/examples")
    return back.select("example_id", "split", "instruction", "input", "output")


def write_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or shared_dir(spark, "write_report")
    writers.write_report(summary_of(labelled(spark, data_dir)), f"{root}/summary")
    return writers.read_report(spark, f"{root}/summary", schemas.SUMMARY)
