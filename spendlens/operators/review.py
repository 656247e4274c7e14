"""Work for reviewers: what a day's load changed, purchases split to stay under
the purchase-order limit, categories for the uncategorized backlog, one name for
each supplier, respelled names of restricted vendors, all subtotals of spend, gaps in
the payment feed and between the two rule sets, and the auditors' sample."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import cents, clean_amount, event_time, strip_ws
from spendlens.functions.names import names_and_patterns
from spendlens.functions.rand import CUTS, draw
from spendlens.functions.tables import distinct_rows, ensure_checkpoint_dir, join_small
from spendlens.functions.workers import ship_package_by_value
from spendlens.operators.audit import evaluate_policy, risk_bands, submitted_vendors
from spendlens.operators.detect import DEFAULT_POLICY, detect_anomalies
from spendlens.policy import Policy

#: Legal forms that don't tell companies apart when they end a name.
LEGAL_FORMS = {"llc", "inc", "co", "ltd", "gmbh", "corp", "sa"}


def daily_review_changes(
    df: DataFrame, arrivals: DataFrame, run_date: str = "2025-12-01", policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Payments whose label is news after the load of ``run_date``.

    Every payment is labelled with what was stored before that day and again
    with what was stored by its end.  Returned are payments of the day that are
    flagged now (``previous_flag`` is NULL) and earlier ones whose label
    changed.  Ids with several different rows, or none in ``arrivals``, are left out.
    """
    start = F.lit(run_date).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(run_date).cast("date"), 1).cast("timestamp_ntz")
    row = F.struct(*[F.sha2(c, 256).alias(c) if c == "description" else F.col(c) for c in df.columns if c != "transaction_id"])
    single = df.groupBy("transaction_id").agg(F.min(row).alias("row"), F.max(row).alias("other")).where("row <=> other")
    stored = arrivals.groupBy("transaction_id").agg(F.min("arrived_at").cast("timestamp_ntz").alias("stored_at"))
    payments = single.select("transaction_id", "row.*").drop("description").join(stored, "transaction_id").where(F.col("stored_at") < end)
    ensure_checkpoint_dir(df.sparkSession)
    payments = payments.checkpoint()  # both labellings read it several times
    before = detect_anomalies(payments.where(F.col("stored_at") < start), policy)
    before = before.select("transaction_id", F.col("spark_risk_flag").alias("previous_flag"))
    now = detect_anomalies(payments, policy).select("transaction_id", "stored_at", F.col("spark_risk_flag").alias("current_flag"))
    changed = F.col("current_flag") != F.coalesce("previous_flag", F.lit("NORMAL"))
    return now.join(before, "transaction_id", "left").where(changed).select("transaction_id", "stored_at", "previous_flag", "current_flag")


def split_purchases(df: DataFrame, policy: Policy = DEFAULT_POLICY, hours: int = 48) -> DataFrame:
    """Payments without a purchase order, each within the limit, that exceed it
    together with the same employee's others to the vendor in the ``hours`` before.

    A window would put a busy employee and vendor into one task, so rows are
    dealt by spans of ``hours`` as well; each row also joins the next span, whose
    payments look back on it.
    """
    limit, span = policy.mandatory_po_threshold, hours * 3600
    amount = clean_amount("amount")
    small = distinct_rows(df.where((amount > 0) & (amount <= limit) & F.col("po_number").isNull() & F.col("vendor_name").isNotNull()))
    small = small.withColumn("event_time", event_time("timestamp")).where("event_time IS NOT NULL")
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("event_time"))
    dealt = small.select(
        "transaction_id", "employee_id", "vendor_name", "event_time", "amount", second.alias("second"), F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead")
    ).withColumn("span", F.floor(F.col("second") / span) + F.col("ahead"))
    window = Window.partitionBy("employee_id", "vendor_name", "span").orderBy("second").rangeBetween(-span, 0)
    summed = dealt.withColumn("window_payments", F.count("*").over(window)).withColumn("total", F.sum(cents("amount")).over(window))
    return summed.where((F.col("ahead") == 0) & (F.col("total") > limit)).select(
        "transaction_id", "employee_id", "vendor_name", "event_time", "amount", "window_payments", F.col("total").cast("double").alias("window_total")
    )


def is_uncategorized(category: Column) -> Column:
    return category.isNull() | (strip_ws(category) == "") | (F.lower(category) == "uncategorized")


def suggest_categories(df: DataFrame) -> DataFrame:
    """For each uncategorized payment, the category under which most of the
    vendor's other payments are booked (of equal ones the first in byte order),
    how many these are, and the share that has it."""
    open_ = is_uncategorized(F.col("category"))
    booked = df.where(~open_ & F.col("vendor_name").isNotNull()).groupBy("vendor_name", "category").agg(F.count("*").alias("n"))
    vendors = booked.groupBy("vendor_name").agg(
        F.sum("n").alias("booked"), F.min(F.struct((-F.col("n")).alias("n"), F.col("category").alias("name"))).alias("top")
    )
    return df.where(open_).select("transaction_id", "vendor_name", clean_amount("amount").alias("amount")).join(vendors, "vendor_name", "left").select(
        "transaction_id", "vendor_name", "amount", F.col("top.name").alias("suggested_category"),
        F.coalesce("booked", F.lit(0)).cast("long").alias("vendor_payments"), (-F.col("top.n") / F.col("booked")).alias("vendor_share"),
    )


def match_key(name: str) -> str:
    """What is left of a company name without case, accents, punctuation,
    spacing and legal form."""
    plain = unicodedata.normalize("NFKD", name).lower()
    words = "".join(c for c in plain if c.isalpha() or c.isdecimal() or c.isspace()).split()
    while len(words) > 1 and words[-1] in LEGAL_FORMS:
        words.pop()
    return " ".join(words)


def supplier_spellings(payments: DataFrame, ledger: DataFrame, submissions: DataFrame) -> DataFrame:
    """Every exact spelling of a payee with its ``match_key``, its rows in each
    table and the dollars paid.  Names are normalized once for each spelling."""
    ship_package_by_value()
    none = F.lit(0).cast("long")
    spend = F.coalesce(F.sum(cents("amount")), F.lit(0)).cast("decimal(38,2)")
    each = [
        payments.groupBy(F.col("vendor_name").alias("spelling")).agg(F.count("*").alias("payments"), spend.alias("spend")),
        ledger.groupBy(F.col("PAYEE").alias("spelling")).agg(F.count("*").alias("ledger_rows")),
        submitted_vendors(submissions).groupBy(F.col("vendor_name").alias("spelling")).agg(F.count("*").alias("submissions")),
    ]
    rows = each[0].unionByName(each[1], allowMissingColumns=True).unionByName(each[2], allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), none).alias(c) for c in ("payments", "ledger_rows", "submissions")]
    key = F.pandas_udf(lambda names: pd.Series([match_key(n) for n in names], dtype="object"), "string")
    spellings = rows.where("spelling IS NOT NULL").groupBy("spelling").agg(*sums, F.coalesce(F.sum("spend"), none).cast("decimal(38,2)").alias("spend"))
    return spellings.withColumn("match_key", key("spelling"))


def consolidate_vendors(spellings: DataFrame) -> DataFrame:
    """One row per supplier, named by its most frequent spelling."""
    rows = F.col("payments") + F.col("ledger_rows") + F.col("submissions")
    return (
        spellings.where("match_key <> ''").groupBy("match_key")
        .agg(F.min(F.struct((-rows).alias("n"), "spelling")).alias("top"), F.count("*").alias("spellings"), F.sum("payments").alias("payments"),
             F.sum("spend").cast("double").alias("total_spend"), F.sum("ledger_rows").alias("ledger_rows"), F.sum("submissions").alias("submissions"))
        .select("match_key", F.col("top.spelling").alias("supplier_name"), "spellings", "payments", "total_spend", "ledger_rows", "submissions")
    )


def name_letters(name: str) -> str:
    """The letters and digits of a name, without case and accents."""
    return "".join(c for c in unicodedata.normalize("NFKD", name).lower() if c.isalpha() or c.isdecimal())


def edits_inside(text: str, pattern: str) -> int:
    """The fewest characters to insert, remove or replace so that ``pattern``
    becomes some part of ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    across = np.arange(len(codes) + 1)
    row = np.zeros(len(across), np.int64)  # the part may begin anywhere
    for code in np.frombuffer(pattern.encode("utf-32-le"), np.uint32):
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (codes != code))
        row = np.minimum.accumulate(new - across) + across
    return int(row.min())


def with_letters(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``letters``, the ``name_letters`` of a column without nulls."""
    ship_package_by_value()
    letters = F.pandas_udf(lambda names: pd.Series([name_letters(n) for n in names], dtype="object"), "string")
    return df.withColumn("letters", letters(name))


def screen_payees(spellings: DataFrame, restricted: DataFrame, letters_per_edit: int = 10) -> DataFrame:
    """Payees whose name holds a restricted vendor's, respelled or not, with
    their rows and dollars; one row for each payee and pattern.

    ``spellings`` is the result of ``supplier_spellings`` with its ``letters``.
    Case, accents, spacing and punctuation don't count, and a pattern may differ
    by one edit for every ``letters_per_edit`` letters it has.  Cut into one part
    more than it may have edits, a pattern leaves some part as it was, so only
    names that hold a part are compared with the whole pattern.
    """
    allowed = F.floor(F.length("sought") / letters_per_edit).cast("int")
    patterns = with_letters(restricted.select("vendor_pattern").where("vendor_pattern IS NOT NULL").distinct(), "vendor_pattern")
    patterns = patterns.where("letters <> ''").withColumnRenamed("letters", "sought").withColumn("allowed", allowed)

    def cut(i: Column) -> Column:
        return F.floor(i * F.length("sought") / (F.col("allowed") + 1)).cast("int")

    parts = F.transform(F.sequence(F.lit(0), F.col("allowed")), lambda i: F.substring("sought", cut(i) + 1, cut(i + 1) - cut(i)))
    parts = patterns.withColumn("pattern", F.explode(parts))
    near = names_and_patterns(spellings.select("letters"), parts.select("pattern")).join(parts, "pattern")
    near = near.select(F.col("name").alias("letters"), "vendor_pattern", "sought", "allowed").distinct()
    edits = F.pandas_udf(lambda names, sought: pd.Series([edits_inside(*x) for x in zip(names, sought)], dtype="int32"), "int")
    found = near.withColumn("edits", edits("letters", "sought")).where("edits <= allowed")
    return spellings.join(found, "letters").select(
        F.col("spelling").alias("payee"), "vendor_pattern", "edits",
        F.contains(F.lower("spelling"), F.lower("vendor_pattern")).alias("exact_hit"),
        "payments", F.col("spend").cast("double").alias("total_spend"), "ledger_rows", "submissions",
    )


def supplier_key(df: DataFrame, name: str = "vendor_name", out: str = "supplier") -> DataFrame:
    """``df`` with ``out``: the ``match_key`` of a name, NULL if it is empty.
    Each spelling is looked at once."""
    ship_package_by_value()
    key = F.pandas_udf(lambda names: pd.Series([match_key(n) for n in names], dtype="object"), "string")
    names = df.select(name).where(F.col(name).isNotNull()).distinct()
    return join_small(df, names.select(name, F.nullif(key(name), F.lit("")).alias(out)), name)


def spend_cube(df: DataFrame) -> DataFrame:
    """Payments, dollars and buyers for every supplier, category and department
    and for all their subtotals; ``level`` names what a row is broken down by.

    Rows repeated in full count once.  They are added up per buyer first, so the
    subtotals are built from few rows."""
    dims = ["supplier", "category", "department"]
    paid = supplier_key(distinct_rows(df)).groupBy(*dims, "employee_id").agg(F.count("*").alias("n"), F.sum(cents("amount")).alias("spend"))
    level = F.concat_ws("+", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims])
    return paid.cube(*dims).agg(
        F.when(level == "", "total").otherwise(level).alias("level"),
        F.sum("n").alias("payments"),
        F.round(F.coalesce(F.sum("spend"), F.lit(0)), 2).cast("double").alias("total_spend"),
        F.count_distinct("employee_id").alias("buyers"),
    ).select("level", *dims, "payments", "total_spend", "buyers")


def reconcile_payment_feed(df: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Payments that are not stored once and logged once, and the dollars that
    totals over all rows would count more than once."""
    whole = df.withColumn("description", F.sha2("description", 256)) if "description" in df.columns else df
    amount = F.coalesce(cents("amount"), F.lit(0))
    versions = whole.groupBy(*df.columns).agg(F.count("*").alias("n"))
    stored = versions.groupBy("transaction_id").agg(
        F.sum("n").alias("stored_rows"), F.count("*").alias("versions"), F.sum((F.col("n") - 1) * amount).alias("again")
    )
    logged = arrivals.groupBy("transaction_id").agg(F.count("*").alias("log_entries"))
    both = stored.join(logged, "transaction_id", "full").fillna(0, ["stored_rows", "versions", "log_entries"])
    status = (
        F.when(F.col("stored_rows") == 0, "NOT_STORED").when(F.col("versions") > 1, "CONFLICT")
        .when(F.col("log_entries") < F.col("stored_rows"), "LOG_GAP").when(F.col("log_entries") > F.col("stored_rows"), "LOG_SURPLUS")
        .otherwise("REPEATED")
    )
    return both.where("stored_rows <> 1 OR log_entries <> 1").select(
        "transaction_id", status.alias("status"), "stored_rows", "versions", "log_entries",
        F.round(F.coalesce("again", F.lit(0)), 2).cast("double").alias("repeated_amount"),
    )


def policy_gap_report(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Payments to which only the invoice audit or only the batch detection
    objects, with the label of the one and the findings of the other."""
    paid = detect_anomalies(df.drop("description"), policy)
    paid = paid.withColumns({"_vendor_raw": F.col("vendor_name"), "hour": F.coalesce(F.hour("event_time"), F.lit(-1))})
    audited = risk_bands(evaluate_policy(paid, policy))
    audit, detector = F.col("recommended_action") != "APPROVE", F.col("spark_risk_flag") != "NORMAL"
    return audited.where(audit != detector).select(
        "transaction_id", "vendor_name", "amount", F.when(audit, "audit").otherwise("detector").alias("objected_by"),
        "spark_risk_flag", "risk_score", "violations",
    )


def draw_audit_sample(df: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """Payments picked by ``n`` dollars that lie at equal distances along all
    dollars paid, from a seeded start; ``picks`` is how many fall on a payment.

    Payments are laid out in seeded order.  They are added up inside cells of
    their draw, and the cells among each other, so no task holds all payments."""
    paid = distinct_rows(df.where(clean_amount("amount").between(0, 1e300))).withColumn("_cents", (cents("amount") * 100).cast("decimal(38,0)")).where("_cents > 0")
    paid = paid.withColumn("_draw", draw(seed, "audit-sample", *df.columns)).withColumn("_cell", F.floor(F.col("_draw") * CUTS))
    cells = paid.groupBy("_cell").agg(F.sum("_cents").alias("_in_cell"))
    before = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("_cell", F.coalesce(F.sum("_in_cell").over(before), F.lit(0)).alias("_before"), F.sum("_in_cell").over(Window.partitionBy()).alias("_total"))
    in_cell = Window.partitionBy("_cell").orderBy("_draw", "transaction_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = paid.withColumn("_upto", F.sum("_cents").over(in_cell)).join(F.broadcast(cells), "_cell")  # at most CUTS cells
    start = F.floor(F.col("_total") * draw(seed, "audit-start", F.lit(0))).cast("decimal(38,0)")

    def picked(upto: Column) -> Column:
        """How many of the picks k, at (k * total + start) / n, lie below ``upto`` cents."""
        return F.ceil((upto * n - start).cast("decimal(38,0)") / F.col("_total"))

    end = F.col("_before") + F.col("_upto")
    picks = (picked(end) - picked(end - F.col("_cents"))).cast("long")
    return laid.withColumn("picks", picks).where("picks > 0").select(
        "transaction_id", "invoice_number", "vendor_name", "amount", "picks", (F.col("_total").cast("double") / 100 / n).alias("sampling_interval")
    )
