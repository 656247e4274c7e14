"""Streaming jobs over the table folder: each reads its table as a file
stream, runs to the end of the available input and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.plans.audit import policy_from
from spendlens.sources.tables import read_table, table_path
from spendlens.streaming import streams


def policy_flag_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return streams.policy_flag_stream(spark, table_path(data_dir, "spend_transactions"), out_dir)


def invoice_audit_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return streams.invoice_audit_stream(
        spark, table_path(data_dir, "invoice_submissions"), policy_from(spark, data_dir), out_dir
    )


def duplicate_invoice_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return streams.duplicate_invoice_stream(spark, table_path(data_dir, "spend_transactions"), out_dir)


def budget_breach_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return streams.budget_breach_stream(
        spark, table_path(data_dir, "spend_transactions"), read_table(spark, data_dir, "department_budgets"), out_dir
    )
