"""Invoice-audit jobs over ``invoice_submissions`` and the restricted list."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import audit as ops
from spendlens.policy import Policy
from spendlens.sources.tables import read_table


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_submissions")


def policy_from(spark: SparkSession, data_dir: str) -> Policy:
    return Policy().with_tables(restricted=read_table(spark, data_dir, "restricted_vendors"))


def invoices(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ops.normalize_invoices(submissions(spark, data_dir), keep=keep)


def normalize_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices(spark, data_dir).drop("department", "_vendor_raw")


def _rule(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ops.apply_rule(invoices(spark, data_dir), name, policy_from(spark, data_dir))


def rule_missing_po(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, "missing_po")


def rule_restricted_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, "restricted_vendor")


def rule_missing_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, "missing_receipt")


def rule_uncategorized(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, "uncategorized")


def rule_off_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, "off_hours")


def evaluate_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = ops.evaluate_policy(invoices(spark, data_dir), policy_from(spark, data_dir))
    return scored.select("submission_id", "violations", "risk_points")


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = ops.evaluate_policy(invoices(spark, data_dir), policy_from(spark, data_dir))
    return ops.risk_bands(scored).select(
        "submission_id", "risk_points", "risk_score", "risk_level", "recommended_action"
    )


def audits(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ops.audit_invoices(invoices(spark, data_dir, keep=keep), policy_from(spark, data_dir), keep=keep)


def audit_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits(spark, data_dir).drop("category")


def audit_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.audit_level_counts(audits(spark, data_dir))


def policy_change_impact(spark: SparkSession, data_dir: str, proposed: Policy | None = None) -> DataFrame:
    """Invoices by risk level under today's policy and a proposed one; by
    default purchase orders are proposed to be required from $10,000 on."""
    current = policy_from(spark, data_dir)
    return ops.policy_change_impact(invoices(spark, data_dir), current, proposed or replace(current, mandatory_po_threshold=10_000.0))


def render_audit_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.render_audit_prompt(audits(spark, data_dir))


def explain_audits(spark: SparkSession, data_dir: str, summarizer_factory=None) -> DataFrame:
    """Executive summaries from a user-supplied summarizer; without one every
    audit keeps its rule-based explanation."""
    from spendlens.operators.inference import explain_audits as run

    return run(audits(spark, data_dir), summarizer_factory).drop("category")


def invoice_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.invoice_resubmissions(submissions(spark, data_dir))
