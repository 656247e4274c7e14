"""Detection and spend-report jobs over ``spend_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import budget, detect, reports, review
from spendlens.policy import Policy
from spendlens.sources.tables import read_table


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spend_transactions")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.detect_anomalies(transactions(spark, data_dir))


def flag_no_po(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.flag_no_po(transactions(spark, data_dir)).select(
        "transaction_id", "amount", "po_number", "no_po_violation"
    )


def flag_uncategorized(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.flag_uncategorized(transactions(spark, data_dir)).select(
        "transaction_id", "category", "amount", "high_uncategorized_violation"
    )


def flag_off_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.flag_off_hours(transactions(spark, data_dir)).select(
        "transaction_id", "event_time", "off_hours_violation"
    )


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.category_stats(transactions(spark, data_dir))


def category_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    df = transactions(spark, data_dir)
    return detect.category_zscore(df).select("transaction_id", "category", "amount", "z_score")


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.duplicate_invoices(transactions(spark, data_dir)).select(
        "transaction_id", "vendor_name", "amount", "event_time", "prev_time", "time_diff_hours", "is_duplicate_risk"
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).select("transaction_id", "z_score", "spark_risk_flag")


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.flagged_transactions(labelled(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.anomaly_counts(labelled(spark, data_dir))


def anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.anomaly_breakdown(reports.anomaly_counts(labelled(spark, data_dir)))


def department_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_spend(transactions(spark, data_dir))


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_vendors(transactions(spark, data_dir))


def spend_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spend_kpis(labelled(spark, data_dir))


def summary_of(lab: DataFrame) -> DataFrame:
    """The nested summary from one labelled frame.  The three roll-ups come
    from one GROUPING SETS pass, checkpointed (its size is one row per label,
    department and vendor), so the labelling runs once."""
    from spendlens.functions.tables import small_copy

    rollups, _ = small_copy(reports.summary_rollups(lab))
    return reports.spend_summary(*reports.split_rollups(rollups))


def spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_of(labelled(spark, data_dir))


def flagged_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_preview(detect.flagged_transactions(labelled(spark, data_dir)))


def planted_anomaly_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.planted_anomaly_recall(labelled(spark, data_dir))


def vendor_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    policy = Policy().with_tables(restricted=read_table(spark, data_dir, "restricted_vendors"))
    return reports.vendor_risk_profile(labelled(spark, data_dir), policy)


def vendor_duplicate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_duplicate_exposure(labelled(spark, data_dir))


def approx_vendor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_vendor_count(transactions(spark, data_dir))


def category_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_amount_quantiles(transactions(spark, data_dir))


def duplicate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.duplicate_chains(transactions(spark, data_dir))


def monthly_department_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.monthly_department_spend(
        transactions(spark, data_dir), read_table(spark, data_dir, "department_budgets")
    )


def department_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    spent = budget.spend_to_date(transactions(spark, data_dir), read_table(spark, data_dir, "department_budgets"))
    return spent.select("transaction_id", "department", "month", "spend_to_date", "monthly_limit", "fired", "points")


def budget_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    spent = budget.spend_to_date(transactions(spark, data_dir), read_table(spark, data_dir, "department_budgets"))
    return budget.first_breaches(spent)


def vendor_payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_payment_velocity(read_table(spark, data_dir, "spend_transactions"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrival_report(
        read_table(spark, data_dir, "spend_transactions"), read_table(spark, data_dir, "payment_arrivals")
    )


def daily_review_changes(spark: SparkSession, data_dir: str, run_date: str = "2025-12-01") -> DataFrame:
    return review.daily_review_changes(transactions(spark, data_dir), read_table(spark, data_dir, "payment_arrivals"), run_date)


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.split_purchases(transactions(spark, data_dir))


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.suggest_categories(transactions(spark, data_dir))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.spend_cube(transactions(spark, data_dir))


def reconcile_payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.reconcile_payment_feed(transactions(spark, data_dir), read_table(spark, data_dir, "payment_arrivals"))


def policy_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    policy = Policy().with_tables(restricted=read_table(spark, data_dir, "restricted_vendors"))
    return review.policy_gap_report(transactions(spark, data_dir), policy)


def draw_audit_sample(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    return review.draw_audit_sample(transactions(spark, data_dir), n, seed)
