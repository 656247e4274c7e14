"""Ledger-preparation and example jobs over ``ledger_lines``,
``spend_taxonomy``, ``labelled_examples`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import examples as ex
from spendlens.operators import ledger as led
from spendlens.sources.tables import read_table


def _ledger(spark, data_dir):
    return read_table(spark, data_dir, "ledger_lines"), read_table(spark, data_dir, "spend_taxonomy")


def examples_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_examples")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.labelled_lines(*_ledger(spark, data_dir))


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.clean_ledger(*_ledger(spark, data_dir))


def assign_base_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.assign_base_risk(clean_ledger(spark, data_dir)).select("ledger_row", "amount_clean", "risk")


def map_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger, taxonomy = _ledger(spark, data_dir)
    return led.map_taxonomy(led.clean_ledger(ledger, taxonomy), taxonomy).select(
        "ledger_row", "CATEGORY", "spend_category", "unspsc_code"
    )


def build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.build_examples(lines(spark, data_dir))


def ledger_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.ledger_spend_by_category(lines(spark, data_dir))


def render_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.render_training_text(examples_table(spark, data_dir))


def render_inference_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.render_inference_prompt(examples_table(spark, data_dir))


def render_conversation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.render_conversation(read_table(spark, data_dir, "conversations"))


def keyword_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.keyword_classify(examples_table(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.label_distribution(examples_table(spark, data_dir))


def unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.unseen_labels(examples_table(spark, data_dir))


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.split_leakage_check(examples_table(spark, data_dir))
