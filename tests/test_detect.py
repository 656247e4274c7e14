"""Detection edge cases and the skew-safe windows against plain windows."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.operators import budget, detect, reports
from tests.conftest import ODD, bag

COLS = schemas.TRANSACTION_COLUMNS


def payments(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(transaction_id=f"T{i:03d}", invoice_number=f"I{i}", timestamp="2025-10-01 10:00:00",
                    vendor_name="V", employee_id="E", department="Sales", category="Office Supplies",
                    amount=100.0, po_number="PO-1", receipt_attached=True, payment_method="Corporate Card",
                    description="d", anomaly_flag="NORMAL")
        base.update(r)
        full.append(tuple(base[c] for c in COLS))
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


def test_duplicate_window_is_inclusive_at_48_hours(spark):
    df = payments(spark, [
        dict(timestamp="2025-10-01 00:00:00"),
        dict(timestamp="2025-10-03 00:00:00"),
        dict(timestamp="2025-10-05 00:00:01"),
        dict(timestamp="bad text"),
        dict(timestamp="2025-10-5 0:0:1"),
    ])
    got = {r.transaction_id: (r.time_diff_hours, r.is_duplicate_risk) for r in detect.duplicate_invoices(df).collect()}
    assert got["T000"] == (None, False)
    assert got["T001"] == (48.0, True)
    assert got["T003"] == (None, False)
    assert got["T002"][1] is False and abs(got["T002"][0] - (48 + 1 / 3600)) < 1e-9
    assert got["T004"] == (0.0, True)


def test_groups_treat_null_and_nan_as_keys(spark):
    df = payments(spark, [
        dict(vendor_name=None, amount=float("nan"), timestamp="2025-10-01 00:00:00"),
        dict(vendor_name=None, amount=float("nan"), timestamp="2025-10-01 01:00:00"),
        dict(vendor_name=None, amount=None, timestamp="2025-10-01 02:00:00"),
    ])
    got = {r.transaction_id: r.is_duplicate_risk for r in detect.duplicate_invoices(df).collect()}
    assert got == {"T000": False, "T001": True, "T002": False}


def test_policy_flags_and_label_order(spark):
    df = payments(spark, [
        dict(amount=5000.0, po_number=None),
        dict(amount=5000.01, po_number=None),
        dict(amount=20000.0, category="uncategorized"),
        dict(amount=20000.0, category="Uncategorized", vendor_name="W"),
        dict(amount=1500.0, payment_method="Employee Expense Reimbursement", timestamp="2025-10-02 04:59:59",
             vendor_name="X"),
        dict(amount=1500.0, payment_method="Employee Expense Reimbursement", timestamp="2025-10-02 05:00:00",
             vendor_name="Y"),
        dict(amount=float("nan"), po_number=None, vendor_name="Z"),
    ])
    got = {r.transaction_id: r.spark_risk_flag for r in detect.detect_anomalies(df).collect()}
    assert got["T000"] == "NORMAL" and got["T001"] == "POLICY_LIMIT_NO_PO"
    assert got["T002"] == "NORMAL" and got["T003"] == "UNCATEGORIZED_HIGH_VALUE"
    assert got["T004"] == "OFF_HOURS_HIGH_SPEND" and got["T005"] == "NORMAL" and got["T006"] == "NORMAL"


def test_zscore_is_never_null(spark):
    df = payments(spark, [dict(category="A", amount=10.0), dict(category="B", amount=5.0),
                          dict(category="B", amount=5.0), dict(category=None, amount=1.0),
                          dict(category=None, amount=3.0), dict(category=None, amount=None)])
    z = {r.transaction_id: r.z_score for r in detect.category_zscore(df).collect()}
    assert z["T000"] == 0.0 and z["T001"] == 0.0 and z["T005"] == 0.0
    assert math.isclose(z["T003"], -1 / math.sqrt(2)) and math.isclose(z["T004"], 1 / math.sqrt(2))


def test_bucketed_predecessor_equals_plain_window(spark):
    df = detect.with_event_time(spark.read.parquet(f"{ODD}/spend_transactions.parquet"))
    w = Window.partitionBy("vendor_name", "amount").orderBy(F.col("event_time").asc_nulls_first(),
                                                             F.col("transaction_id").asc_nulls_first())
    plain = df.withColumn("prev_time", F.lag("event_time").over(w))
    fast = detect.duplicate_invoices(df)
    cols = ["transaction_id", "vendor_name", "amount", "event_time", "prev_time"]
    assert bag(fast.select(*cols).collect()) == bag(plain.select(*cols).collect())


def test_running_budget_equals_plain_window(spark):
    tx = spark.read.parquet(f"{ODD}/spend_transactions.parquet")
    budgets = spark.read.parquet(f"{ODD}/department_budgets.parquet")
    fast = budget.spend_to_date(tx, budgets)
    dated = budget.dated_payments(tx)
    w = Window.partitionBy("department", "month").orderBy("event_time", "transaction_id")
    plain = dated.withColumn(
        "spend_to_date",
        F.round(F.coalesce(F.sum(F.when(~F.isnan("amount"), F.col("amount")).cast("decimal(20,2)")).over(w),
                           F.lit(0)), 2).cast("double"),
    )
    cols = ["transaction_id", "department", "month", "spend_to_date"]
    assert bag(fast.select(*cols).collect()) == bag(plain.select(*cols).collect())


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.read.parquet(f"{ODD}/spend_transactions.parquet")
    a = detect.detect_anomalies(df).select("transaction_id", "z_score", "spark_risk_flag")
    b = detect.detect_anomalies(df.repartition(13)).select("transaction_id", "z_score", "spark_risk_flag")
    assert bag(a.collect()) == bag(b.collect())


def test_count_query_reads_only_needed_columns(spark):
    df = spark.read.parquet(f"{ODD}/spend_transactions.parquet")
    from spendlens.operators import reports

    plan = reports.anomaly_counts(detect.detect_anomalies(df))._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "employee_id" not in plan
    assert "Python" not in plan


def test_chains_of_tied_payments_survive_any_order(spark):
    rows = [("V", 10.0, "2025-11-05 03:07:09", "T1")] * 2 + [("V", 10.0, "2025-11-09 03:07:09", "T2"), ("W", 5.0, "2025-11-05 00:00:00", "T3")]
    df = spark.createDataFrame(rows, "vendor_name string, amount double, timestamp string, transaction_id string")
    more = ["invoice_number", "department", "category", "po_number", "payment_method", "anomaly_flag"]
    df = df.withColumns({c: F.lit(None).cast("string") for c in more})
    chains = detect.duplicate_chains(df).collect()
    assert [(r.vendor_name, r.chain_rows, r.span_hours) for r in chains] == [("V", 2, 0.0)]


def test_vendor_payment_velocity_by_hand(spark):
    rows = [("V", 10.0, "2025-11-01 1:0:0"), ("V", 20.0, "2025-11-01 2:0:0"), ("V", 6.0, "2025-12-01 2:0:0"), ("V", None, "2025-12-02 2:0:0"), (None, 1.0, "2025-12-02 2:0:0")]
    df = spark.createDataFrame(rows, "vendor_name string, amount double, timestamp string")
    got = {str(r.day): tuple(r)[2:] for r in reports.vendor_payment_velocity(df).collect()}
    assert got == {
        "2025-11-01": (2, 30.0, 0.0, 0.0, None, None),
        "2025-12-01": (1, 6.0, 2 / 30, 1.0, 1 / (2 / 30), 6.0),
        "2025-12-02": (1, 0.0, 1 / 30, 6 / 30, 1 / (1 / 30), 0.0),
    }


def test_late_arrivals_by_hand(spark):
    paid = [("A", "IT", "2025-11-05 00:00:00"), ("B", "IT", "2025-11-03 00:00:00"), ("C", None, "2025-11-09 00:00:00"),
            ("D", "HR", "2025-11-08 00:00:00"), ("E", "HR", "2025-11-07 12:00:00"), ("F", "HR", "2025-11-01 00:00:00"), ("B", "IT", "2025-11-03 00:00:00")]
    stored = [(1, "A", "2026-01-01 10:00:00"), (2, "B", "2026-01-01 10:00:01"), (3, "C", "2026-01-01 11:00:00"),
              (4, "D", "2026-01-01 12:00:00"), (5, "E", "2026-01-01 12:00:00"), (6, "A", "2026-01-01 13:00:00")]
    df = spark.createDataFrame(paid, "transaction_id string, department string, timestamp string")
    arrivals = spark.createDataFrame(stored, "arrival_id long, transaction_id string, at string").withColumn("arrived_at", F.col("at").cast("timestamp"))
    got = {r.department: tuple(r)[2:] for r in reports.late_arrival_report(df, arrivals).collect()}
    assert got == {"IT": (2, 1, 48.0, 48.0), "HR": (2, 1, 36.0, 36.0)}


def test_spend_summary_by_hand(spark):
    counts = spark.createDataFrame([("NORMAL", 6), ("MISSING_PO", 3), ("DUPLICATE_INVOICE", 2)], "spark_risk_flag string, count long")
    spend = "total_spend double, avg_spend double, tx_count long"
    departments = spark.createDataFrame([("Legal", 10.0, 5.0, 2), ("IT", 90.5, 30.17, 3), (None, None, None, 1), ("HR", 10.0, 2.0, 5)], f"department string, {spend}")
    vendors = spark.createDataFrame([("B", 7.0, 1), ("A", 7.0, 2), ("C", 80.0, 4)], "vendor string, total_spend double, tx_count long")
    row = reports.spend_summary(counts, departments, vendors).first()
    assert (row.total_transactions, row.flagged_total_count) == (11, 5)
    assert row.anomalies == {"NORMAL": 6, "MISSING_PO": 3, "DUPLICATE_INVOICE": 2}
    assert [tuple(d) for d in row.department_spend] == [("IT", 90.5, 30.17, 3), ("HR", 10.0, 2.0, 5), ("Legal", 10.0, 5.0, 2), (None, None, None, 1)]
    assert [tuple(v) for v in row.top_vendors] == [("C", 80.0, 4), ("A", 7.0, 2), ("B", 7.0, 1)]


def test_busy_days_are_split_with_equal_results(spark):
    import random

    rng = random.Random(2)
    rows = [
        dict(timestamp=rng.choice([f"2025-10-0{rng.randrange(1, 5)} 0{rng.randrange(3)}:00:0{rng.randrange(3)}", "N/A"]),
             amount=rng.choice([1.0, 1.0, 1.0, float("nan"), None]), vendor_name=rng.choice(["V", "V", None]), transaction_id=f"T{rng.randrange(150)}")
        for _ in range(400)
    ]
    df = payments(spark, rows + rows[:50])
    whole, split = (detect.duplicate_invoices(df, busy_rows=n) for n in (10**6, 10))
    assert split.columns == whole.columns and bag(split.collect()) == bag(whole.collect())
    one_window = Window.partitionBy("vendor_name", "amount").orderBy(F.col("event_time").asc_nulls_first(), "transaction_id", "invoice_number")
    plain = detect.with_event_time(df).withColumn("prev_time", F.lag("event_time").over(one_window))
    assert bag(split.select("transaction_id", "event_time", "prev_time").collect()) == bag(plain.select("transaction_id", "event_time", "prev_time").collect())
