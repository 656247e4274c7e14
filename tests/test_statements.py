"""Each query with a DuckDB statement returns the same multiset of rows as it."""

import pytest

from spendlens.plans import audit, audit_sql, detection, detection_sql, preparation, preparation_sql
from tests.conftest import bag, data_folders, duck_for

CASES = [
    (detection, detection_sql, name)
    for name in (
        "anomaly_counts", "detect_anomalies", "flagged_transactions", "spend_kpis", "anomaly_breakdown",
        "planted_anomaly_recall", "flag_no_po", "flag_uncategorized", "flag_off_hours", "category_stats",
        "category_zscore", "duplicate_invoices", "department_spend", "top_vendors", "duplicate_chains",
        "monthly_department_spend", "department_budget", "flagged_preview", "vendor_risk_profile",
        "vendor_duplicate_exposure", "daily_review_changes", "split_purchases", "suggest_categories",
        "vendor_payment_velocity", "late_arrival_report", "reconcile_payment_feed",
    )
] + [
    (preparation, preparation_sql, name)
    for name in (
        "clean_ledger", "assign_base_risk", "map_taxonomy", "ledger_spend_by_category", "render_training_text",
        "render_inference_prompt", "render_conversation", "keyword_classify", "label_distribution",
        "unseen_labels", "split_leakage_check", "build_examples",
    )
] + [
    (audit, audit_sql, name)
    for name in (
        "normalize_invoices", "rule_missing_po", "rule_restricted_vendor", "rule_missing_receipt",
        "rule_uncategorized", "rule_off_hours", "evaluate_policy", "risk_bands", "audit_invoices",
        "audit_level_counts", "invoice_resubmissions", "policy_change_impact",
    )
]


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("plan,sql,name", CASES, ids=[c[2] for c in CASES])
def test_query_matches_statement(spark, folder, plan, sql, name):
    got = bag(getattr(plan, name)(spark, folder).collect())
    expected = bag(duck_for(folder).sql(getattr(sql, name.upper() + "_SQL")).fetchall())
    assert got == expected
