"""Invoice audit: the scoring examples, absent-versus-null keys and a
brute-force check of every rule over the odd submissions."""

import datetime
import json
import re

import pytest
from pyspark.sql import functions as F

from spendlens.operators import audit
from spendlens.plans import audit as audit_plan
from spendlens.policy import Policy
from tests.conftest import ODD

POLICY = Policy(restricted_vendors=("Apex Global Vendor LLC",))


def run(spark, payloads, policy=POLICY):
    rows = [(i, p) for i, p in enumerate(payloads)]
    subs = spark.createDataFrame(rows, "submission_id long, payload string")
    return {r.submission_id: r for r in audit.audit_invoices(audit.normalize_invoices(subs), policy).collect()}


def test_safe_invoice_is_approved(spark):
    r = run(spark, [json.dumps({"invoice_number": "INV-1", "vendor_name": "Staples", "amount": 45.0,
                                "po_number": "PO-1", "receipt_attached": True, "category": "Office Supplies"})])[0]
    assert r.risk_score == 0 and r.risk_level == "LOW" and r.recommended_action == "APPROVE"
    assert r.explanation == "Rule-based enterprise risk audit applied. 0 policy violations flagged."


def test_restricted_vendor_scores_fifty(spark):
    r = run(spark, [json.dumps({"vendor_name": "apex global vendor llc (EU)", "amount": 40.0, "po_number": "PO-2",
                                "receipt_attached": True, "category": "Office Supplies"})])[0]
    assert r.risk_score == 50 and r.risk_level == "HIGH"
    assert any("restricted vendor" in v for v in r.violations)


def test_missing_po_scores_thirty_five(spark):
    r = run(spark, [json.dumps({"vendor_name": "Dell", "amount": 7500.0, "po_number": None,
                                "receipt_attached": True, "category": "Hardware & Equipment"})])[0]
    assert r.risk_score == 35 and r.violations == ["Purchase Order (PO) missing for spend exceeding $5,000.00"]


def test_all_rules_cap_at_hundred(spark):
    p = {"vendor_name": "Apex Global Vendor LLC", "amount": 18500.0, "po_number": " ", "receipt_attached": False,
         "category": "UNCATEGORIZED", "payment_method": "Employee Expense Reimbursement",
         "timestamp": "2025-11-5 3:07:09"}
    r = run(spark, [json.dumps(p)])[0]
    assert r.risk_score == 100 and r.risk_level == "CRITICAL" and r.recommended_action == "AUTOMATIC_REJECT"
    assert r.violation_count == 5
    assert r.violations[4] == ("Employee expense reimbursement of $18,500.00 submitted between 01:00-04:00 exceeds "
                               "off-hours limit of $1,000.00")


def test_absent_and_null_keys_differ(spark):
    absent = json.dumps({"amount": 100.0})
    null_receipt = json.dumps({"amount": 100.0, "receipt_attached": None})
    null_category = json.dumps({"amount": 20000.0, "po_number": "PO-1", "category": None})
    absent_category = json.dumps({"amount": 20000.0, "po_number": "PO-1"})
    out = run(spark, [absent, null_receipt, null_category, absent_category])
    assert out[0].risk_score == 0 and out[0].invoice_number == "INV-UNKNOWN" and out[0].vendor_name == "Unknown Vendor"
    assert out[1].risk_score == 20
    assert out[2].risk_score == 0
    assert out[3].risk_score == 25


def test_bands_at_boundaries(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([0, 14, 15, 20, 34, 35, 65, 69, 70, 160])],
                               "submission_id long, risk_points int")
    got = {r.risk_points: (r.risk_score, r.risk_level) for r in audit.risk_bands(df).collect()}
    assert got[14] == (14, "LOW") and got[15] == (15, "MEDIUM") and got[20] == (20, "MEDIUM")
    assert got[35] == (35, "HIGH") and got[65] == (65, "HIGH") and got[70] == (70, "CRITICAL")
    assert got[160] == (100, "CRITICAL")


def test_non_objects_are_quarantined(spark):
    payloads = ['{"amount": 1', "", "null", "[]", '{"amount": "12.5"}']
    subs = spark.createDataFrame([(i, p, datetime.datetime(2025, 1, 1)) for i, p in enumerate(payloads)],
                                 "submission_id long, payload string, received_at timestamp_ntz")
    assert sorted(r.submission_id for r in audit.quarantine_payloads(subs).collect()) == [0, 1, 2, 3]
    inv = audit.normalize_invoices(subs).collect()
    assert [(r.submission_id, r.amount) for r in inv] == [(4, 12.5)]


def expected_audit(payload, patterns):
    """The rules written out in plain Python, one invoice at a time."""
    try:
        o = json.loads(payload)
    except Exception:
        return None
    if not isinstance(o, dict):
        return None
    a = o.get("amount", 0.0)
    if isinstance(a, bool):
        a = None
    elif isinstance(a, (int, float)):
        a = float(a)
    elif isinstance(a, str):
        a = float(a) if re.match(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$", a) else None
    else:
        a = None
    po = o.get("po_number")
    receipt = o.get("receipt_attached", True)
    category = o.get("category", "Uncategorized")
    method = o.get("payment_method", "Direct Invoice")
    ts = o.get("timestamp")
    hour = -1
    if isinstance(ts, str) and re.match(r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", ts):
        try:
            hour = datetime.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").hour
        except ValueError:
            pass
    vendor = o.get("vendor_name") or ""
    msgs, pts = [], 0
    if a is not None and a > 5000 and (po is None or str(po).strip() == "" or str(po).lower() == "none"):
        msgs.append("Purchase Order (PO) missing for spend exceeding $5,000.00")
        pts += 35
    if any(p.lower() in vendor.lower() for p in patterns):
        msgs.append(f"Vendor '{vendor}' is on company restricted vendor list")
        pts += 50
    if a is not None and a > 50 and not receipt:
        msgs.append("Receipt required for expense exceeding $50.00")
        pts += 20
    if a is not None and a > 10000 and category is not None and category.lower() == "uncategorized":
        msgs.append("High value transaction ($10,000+) tagged as Uncategorized")
        pts += 25
    if 1 <= hour <= 4 and method == "Employee Expense Reimbursement" and a is not None and a > 1000:
        msgs.append(f"Employee expense reimbursement of ${a:,.2f} submitted between 01:00-04:00 exceeds "
                    "off-hours limit of $1,000.00")
        pts += 30
    inv = o.get("invoice_number", "INV-UNKNOWN")
    ven = o.get("vendor_name", "Unknown Vendor")
    prompt = (f"You are an enterprise spend auditor. Review invoice {inv} from Vendor '{ven}' for ${a} in category "
              f"'{category}'. Rule Violations identified: {msgs}. Provide a 2-sentence executive summary of the risk.")
    return inv, ven, a, min(pts, 100), msgs, prompt


@pytest.mark.parametrize("folder", [ODD])
def test_audit_matches_plain_rules(spark, folder):
    subs = spark.read.parquet(f"{folder}/invoice_submissions.parquet").collect()
    patterns = [r.vendor_pattern for r in spark.read.parquet(f"{folder}/restricted_vendors.parquet").collect()]
    expected = {s.submission_id: expected_audit(s.payload, patterns) for s in subs}
    expected = {k: v for k, v in expected.items() if v is not None}
    got = {r.submission_id: r for r in audit_plan.audit_invoices(spark, folder).collect()}
    prompts = {r.submission_id: r.prompt for r in audit_plan.render_audit_prompt(spark, folder).collect()}
    assert set(got) == set(expected)
    assert all(0 <= r.risk_score <= 100 for r in got.values())
    for sid, e in expected.items():
        r = got[sid]
        assert (r.invoice_number, r.vendor_name, r.amount, r.risk_score, list(r.violations), prompts[sid]) == e


def test_audit_plan_has_no_shuffle_and_no_python(spark):
    subs = spark.createDataFrame([(1, "{}")], "submission_id long, payload string")
    plan = audit.audit_invoices(audit.normalize_invoices(subs), POLICY)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_explanations_use_only_real_replies(spark):
    from spendlens.operators.inference import explain_audits

    subs = spark.createDataFrame([(1, json.dumps({"amount": 9000.0}))], "submission_id long, payload string")
    audits = audit.audit_invoices(audit.normalize_invoices(subs), POLICY)
    rules = ("Rule-based enterprise risk audit applied. 1 policy violations flagged.", "rules")

    def explained(factory):
        r = explain_audits(audits, factory).collect()[0]
        assert r.risk_score == 35
        return r.explanation, r.explanation_source

    def broken():
        raise RuntimeError("model unavailable")

    assert explained(None) == explained(broken) == rules
    assert explained(lambda: lambda prompts: broken()) == rules
    for reply in ([None], [""], [" \n"], [], ["one", "too many"]):
        assert explained(lambda reply=reply: lambda prompts: reply) == rules
    assert explained(lambda: lambda prompts: ["A summary. \n"]) == ("A summary.", "model")
