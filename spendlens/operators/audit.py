"""Invoice audit: five weighted policy rules, a capped score, a risk band and
a recommended action for every submitted invoice.

Payloads are parsed into Spark's VARIANT type, which keeps an absent key
(SQL NULL) distinct from a key holding JSON null (a variant null).  Every
step is a per-row projection with no shuffle, so the same operators run on a
streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import (
    event_time,
    float_text,
    money_sum,
    money_text,
    quoted_text,
    strip_ws,
    with_json,
)
from spendlens.functions.names import mark_restricted
from spendlens.policy import Policy

DEFAULT_POLICY = Policy()

# Defaults the audit uses for absent payload keys.
ABSENT_DEFAULTS = {
    "invoice_number": "INV-UNKNOWN",
    "vendor_name": "Unknown Vendor",
    "category": "Uncategorized",
    "payment_method": "Direct Invoice",
}

DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

RULE_POINTS = {"missing_po": 35, "restricted_vendor": 50, "missing_receipt": 20, "uncategorized": 25, "off_hours": 30}

LEVELS = (("CRITICAL", "AUTOMATIC_REJECT", 70), ("HIGH", "FLAG_FOR_HUMAN_REVIEW", 35), ("MEDIUM", "FLAG_FOR_HUMAN_REVIEW", 15))


def _money(x: float) -> str:
    return f"{x:,.2f}"


def parse_payloads(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``_doc`` (the parsed payload) and ``is_object``."""
    is_obj = F.coalesce(F.col(payload_col).rlike(r"^\s*\{") & F.col("_doc").isNotNull(), F.lit(False))
    return with_json(df, F.col(payload_col), "_doc").withColumn("is_object", is_obj)


def _objects_only(submissions: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Rows whose payload is a JSON object, with ``_doc`` parsed once."""
    return parse_payloads(submissions, payload_col).where("is_object").drop("is_object")


def _field(key: str) -> Column:
    return F.try_variant_get(F.col("_doc"), f"$.{key}", "variant")


def _text_field(key: str) -> Column:
    raw = _field(key)
    value = F.try_variant_get(raw, "$", "string")
    if key in ABSENT_DEFAULTS:
        return F.when(raw.isNull(), F.lit(ABSENT_DEFAULTS[key])).otherwise(value)
    return value


def _amount_field() -> Column:
    raw = _field("amount")
    kind = F.schema_of_variant(raw)
    as_text = F.try_variant_get(raw, "$", "string")
    number = F.when(
        kind.isin("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL"),
        F.try_variant_get(raw, "$", "double"),
    )
    text = F.when((kind == F.lit("STRING")) & as_text.rlike(DECIMAL_TEXT), F.trim(as_text).cast("double"))
    return F.when(raw.isNull(), F.lit(0.0)).otherwise(F.coalesce(number, text))


def _receipt_field() -> Column:
    raw = _field("receipt_attached")
    value = F.when(F.schema_of_variant(raw) == F.lit("BOOLEAN"), F.try_variant_get(raw, "$", "boolean"))
    return F.when(raw.isNull(), F.lit(True)).otherwise(value)


def normalize_invoices(submissions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed invoice fields for every submission whose payload is a JSON object.

    Absent keys take the audit's defaults; keys present with null stay NULL.
    ``hour`` is the hour of the invoice time, or -1 when it is absent, null or
    unreadable.  ``_vendor_raw`` keeps the vendor as given (absent → NULL) for
    the restricted-vendor rule.
    """
    parsed = _objects_only(submissions)
    t = event_time(_text_field("timestamp"))
    return parsed.select(
        "submission_id",
        *keep,
        _text_field("invoice_number").alias("invoice_number"),
        _text_field("vendor_name").alias("vendor_name"),
        _amount_field().alias("amount"),
        _text_field("po_number").alias("po_number"),
        _receipt_field().alias("receipt_attached"),
        _text_field("category").alias("category"),
        _text_field("payment_method").alias("payment_method"),
        F.coalesce(F.hour(t), F.lit(-1)).cast("int").alias("hour"),
        _text_field("department").alias("department"),
        F.try_variant_get(_field("vendor_name"), "$", "string").alias("_vendor_raw"),
    )


def _rule(fired: Column, message: Column, points: int) -> Column:
    f = F.coalesce(fired, F.lit(False))
    return F.struct(
        f.alias("fired"),
        F.when(f, message).alias("message"),
        F.when(f, F.lit(points)).otherwise(F.lit(0)).alias("points"),
    )


def rule_missing_po(policy: Policy = DEFAULT_POLICY) -> Column:
    po = F.col("po_number")
    missing = po.isNull() | (strip_ws(po) == F.lit("")) | (F.lower(po) == F.lit("none"))
    msg = F.lit(f"Purchase Order (PO) missing for spend exceeding ${_money(policy.mandatory_po_threshold)}")
    return _rule((F.col("amount") > F.lit(policy.mandatory_po_threshold)) & missing, msg, RULE_POINTS["missing_po"])


def rule_restricted_vendor(policy: Policy = DEFAULT_POLICY) -> Column:
    """Reads ``_restricted``, whether the vendor's name holds a restricted one."""
    v = F.coalesce(F.col("_vendor_raw"), F.lit(""))
    msg = F.concat(F.lit("Vendor '"), v, F.lit("' is on company restricted vendor list"))
    return _rule(F.col("_restricted"), msg, RULE_POINTS["restricted_vendor"])


def rule_missing_receipt(policy: Policy = DEFAULT_POLICY) -> Column:
    missing = ~F.coalesce(F.col("receipt_attached"), F.lit(False))
    msg = F.lit(f"Receipt required for expense exceeding ${_money(policy.max_receiptless_amount)}")
    return _rule((F.col("amount") > F.lit(policy.max_receiptless_amount)) & missing, msg, RULE_POINTS["missing_receipt"])


def rule_uncategorized(policy: Policy = DEFAULT_POLICY) -> Column:
    msg = F.lit(f"High value transaction (${policy.high_risk_uncategorized_threshold:,.0f}+) tagged as Uncategorized")
    fired = (F.col("amount") > F.lit(policy.high_risk_uncategorized_threshold)) & (
        F.lower(F.col("category")) == F.lit("uncategorized")
    )
    return _rule(fired, msg, RULE_POINTS["uncategorized"])


def rule_off_hours(policy: Policy = DEFAULT_POLICY) -> Column:
    fired = (
        F.col("hour").between(policy.off_hours_start_hour, policy.off_hours_end_hour)
        & (F.col("payment_method") == F.lit("Employee Expense Reimbursement"))
        & (F.col("amount") > F.lit(policy.off_hours_max_amount))
    )
    msg = F.concat(
        F.lit("Employee expense reimbursement of $"),
        money_text(F.col("amount")),
        F.lit(
            f" submitted between {policy.off_hours_start_hour:02d}:00-{policy.off_hours_end_hour:02d}:00"
            f" exceeds off-hours limit of ${_money(policy.off_hours_max_amount)}"
        ),
    )
    return _rule(fired, msg, RULE_POINTS["off_hours"])


RULES = (
    ("missing_po", rule_missing_po),
    ("restricted_vendor", rule_restricted_vendor),
    ("missing_receipt", rule_missing_receipt),
    ("uncategorized", rule_uncategorized),
    ("off_hours", rule_off_hours),
)


def apply_rule(invoices: DataFrame, name: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One rule's outcome per invoice: fired, message, points."""
    rule = dict(RULES)[name](policy)
    if name == "restricted_vendor":
        invoices = mark_restricted(invoices, "_vendor_raw", policy, "_restricted")
    return invoices.select("submission_id", rule.alias("_r")).select("submission_id", "_r.*")


def evaluate_policy(invoices: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``violations`` (messages of fired rules, in rule order) and the
    uncapped ``risk_points``."""
    results = [build(policy) for _, build in RULES]
    violations = F.array_compact(F.array(*[r["message"] for r in results]))
    points = sum((r["points"] for r in results[1:]), results[0]["points"])
    marked = mark_restricted(invoices, "_vendor_raw", policy, "_restricted")
    return marked.withColumns({"violations": violations, "risk_points": points.cast("int")}).drop("_restricted")


def risk_bands(scored: DataFrame) -> DataFrame:
    """Cap points at 100 and map the score to a level and an action."""
    score = F.least(F.col("risk_points"), F.lit(100)).cast("int")
    level = F.lit("LOW")
    action = F.lit("APPROVE")
    for name, act, floor in reversed(LEVELS):
        level = F.when(score >= floor, F.lit(name)).otherwise(level)
        action = F.when(score >= floor, F.lit(act)).otherwise(action)
    return scored.withColumn("risk_score", score).withColumn("risk_level", level).withColumn(
        "recommended_action", action
    )


def rule_based_explanation(violation_count: Column) -> Column:
    return F.concat(
        F.lit("Rule-based enterprise risk audit applied. "),
        violation_count.cast("string"),
        F.lit(" policy violations flagged."),
    )


AUDIT_COLUMNS = (
    "submission_id",
    "invoice_number",
    "vendor_name",
    "amount",
    "risk_score",
    "risk_level",
    "violations",
    "violation_count",
    "recommended_action",
    "explanation",
)


def audit_invoices(invoices: DataFrame, policy: Policy = DEFAULT_POLICY, keep: tuple[str, ...] = ()) -> DataFrame:
    """The full audit result per normalized invoice."""
    banded = risk_bands(evaluate_policy(invoices, policy))
    n = F.size("violations").cast("int")
    out = banded.withColumn("violation_count", n).withColumn("explanation", rule_based_explanation(n))
    cols = list(AUDIT_COLUMNS)
    return out.select(cols[0], *keep, *cols[1:], "category")


def audit_level_counts(audits: DataFrame) -> DataFrame:
    return audits.groupBy("risk_level", "recommended_action").agg(
        F.count(F.lit(1)).alias("submissions"),
        money_sum("amount").alias("total_amount"),
        F.avg("violation_count").cast("double").alias("avg_violations"),
    )


def policy_change_impact(invoices: DataFrame, current: Policy, proposed: Policy) -> DataFrame:
    """How many invoices, and which amounts, move between risk levels when the
    ``proposed`` policy replaces the ``current`` one."""
    both = invoices
    for name, policy in (("current", current), ("proposed", proposed)):
        both = risk_bands(evaluate_policy(both, policy)).withColumnsRenamed({"risk_level": f"{name}_level", "recommended_action": f"{name}_action"})
    return both.groupBy("current_level", "proposed_level", "current_action", "proposed_action").agg(
        F.count("*").alias("submissions"), F.coalesce(money_sum("amount"), F.lit(0.0)).alias("total_amount")
    )


def submitted_vendors(submissions: DataFrame) -> DataFrame:
    """The vendor name of every invoice that gives one as text."""
    name = _field("vendor_name")
    text = F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string"))
    return _objects_only(submissions).select(text.alias("vendor_name")).where("vendor_name IS NOT NULL")


def audit_prompt() -> Column:
    """The summary request sent to a language model for an audit."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("None"))

    listed = F.concat(F.lit("["), F.array_join(F.transform("violations", quoted_text), ", "), F.lit("]"))
    return F.concat(
        F.lit("You are an enterprise spend auditor. Review invoice "),
        text("invoice_number"),
        F.lit(" from Vendor '"),
        text("vendor_name"),
        F.lit("' for $"),
        float_text(F.col("amount")),
        F.lit(" in category '"),
        text("category"),
        F.lit("'. Rule Violations identified: "),
        listed,
        F.lit(". Provide a 2-sentence executive summary of the risk."),
    )


def render_audit_prompt(audits: DataFrame) -> DataFrame:
    return audits.select("submission_id", audit_prompt().alias("prompt"))


def quarantine_payloads(submissions: DataFrame, reason: str = "payload is not a JSON object") -> DataFrame:
    """Submissions whose payload is not a JSON object, with the raw text."""
    return (
        parse_payloads(submissions)
        .where(~F.col("is_object"))
        .select("submission_id", "received_at", F.col("payload").alias("raw_payload"), F.lit(reason).alias("reason"))
    )


def invoice_resubmissions(submissions: DataFrame) -> DataFrame:
    """Payload texts submitted more than once: how many times, and the first
    and last submission (id and arrival time).

    A plain aggregate by payload text, so even a payload sent millions of
    times costs one partial aggregate per task.
    """
    first = F.min(F.struct("received_at", "submission_id"))
    last = F.max(F.struct("received_at", "submission_id"))
    repeated = submissions.groupBy("payload").agg(
        F.count(F.lit(1)).alias("submissions"), first.alias("_first"), last.alias("_last")
    )
    return repeated.where(F.col("submissions") > 1).select(
        "payload",
        "submissions",
        F.col("_first.submission_id").alias("first_submission_id"),
        F.col("_last.submission_id").alias("last_submission_id"),
        F.col("_first.received_at").alias("first_received_at"),
        F.col("_last.received_at").alias("last_received_at"),
    )
