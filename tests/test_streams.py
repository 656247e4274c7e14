"""Streams give the batch answer, including across a stop and restart."""

import os
import tempfile

from pyspark.sql import functions as F

from spendlens.operators import budget, detect
from spendlens.plans import audit, detection
from spendlens.streaming import streams
from tests.conftest import ODD, SF, bag


def split_into_files(spark, table, parts, order_col=None, folder=ODD):
    """Copies the table into several files (test input), returned in arrival order.

    Without ``order_col`` the files are contiguous runs of the stored order,
    which is the arrival order; with it, rows are spread by a hash of it.
    """
    src = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(f"{folder}/{table}.parquet").coalesce(1)
    staged = f"{src}/staged"
    if order_col is None:
        n = df.count()
        part = F.floor(F.monotonically_increasing_id() * parts / F.lit(n)).cast("int")
    else:
        part = F.pmod(F.xxhash64(order_col), F.lit(parts))
    df.withColumn("_p", part).write.partitionBy("_p").parquet(staged)
    return src, [f"{staged}/_p={i}" for i in range(parts)]


def feed(src_dir, folders, upto):
    live = f"{src_dir}/live"
    os.makedirs(live, exist_ok=True)
    for i, folder in enumerate(folders[:upto]):
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                target = f"{live}/part-{i}-{name}"
                if not os.path.exists(target):
                    with open(f"{folder}/{name}", "rb") as a, open(target, "wb") as b:
                        b.write(a.read())
    return live


def test_policy_flags_survive_restart(spark):
    src, folders = split_into_files(spark, "spend_transactions", 4, "transaction_id")
    out = tempfile.mkdtemp(prefix="stream-out-")
    streams.policy_flag_stream(spark, feed(src, folders, 2), out)
    got = streams.policy_flag_stream(spark, feed(src, folders, 4), out)
    ref = detect.flag_off_hours(detect.flag_uncategorized(detect.flag_no_po(
        spark.read.parquet(f"{ODD}/spend_transactions.parquet")))).select(
        "transaction_id", "no_po_violation", "high_uncategorized_violation", "off_hours_violation")
    assert bag(got.collect()) == bag(ref.collect())


def test_invoice_stream_equals_batch_audit(spark):
    src, folders = split_into_files(spark, "invoice_submissions", 3, "submission_id")
    out = tempfile.mkdtemp(prefix="stream-out-")
    policy = audit.policy_from(spark, ODD)
    streams.invoice_audit_stream(spark, feed(src, folders, 1), policy, out)
    got = streams.invoice_audit_stream(spark, feed(src, folders, 3), policy, out)
    ref = audit.audits(spark, ODD, keep=("received_at",)).select(*streams.INVOICE_STREAM_COLUMNS)
    assert bag(got.collect()) == bag(ref.collect())
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() == q.select("submission_id").distinct().count()


def test_duplicate_stream_handles_late_rows(spark):
    # The stored order is the arrival order; rows arrive up to 20 days late.
    src, folders = split_into_files(spark, "spend_transactions", 3, folder=SF)
    out = tempfile.mkdtemp(prefix="stream-out-")
    streams.duplicate_invoice_stream(spark, feed(src, folders, 1), out)
    streams.duplicate_invoice_stream(spark, feed(src, folders, 2), out)
    got = streams.duplicate_invoice_stream(spark, feed(src, folders, 3), out)
    ref = detection.duplicate_invoices(spark, SF).where(F.col("event_time").isNotNull()).select(
        "transaction_id", "event_time", "is_duplicate_risk")
    assert bag(got.collect()) == bag(ref.collect())


def test_budget_stream_equals_batch(spark):
    src, folders = split_into_files(spark, "spend_transactions", 3, "timestamp")
    out = tempfile.mkdtemp(prefix="stream-out-")
    budgets = spark.read.parquet(f"{ODD}/department_budgets.parquet")
    streams.budget_breach_stream(spark, feed(src, folders, 2), budgets, out)
    got = streams.budget_breach_stream(spark, feed(src, folders, 3), budgets, out)
    assert bag(got.collect()) == bag(detection.budget_breaches(spark, ODD).collect())


def test_first_breaches_need_few_payments(spark):
    minute = F.format_string("2025-10-%02d 10:%02d:%02d", F.col("id") % 28 + 1, F.col("id") % 60, F.col("id") % 50)
    amount = (F.col("id") * 7919 % 2000 - 900).cast("double")
    tx = spark.range(6000).select(F.col("id").cast("string").alias("transaction_id"), minute.alias("timestamp"), F.format_string("d%d", F.col("id") % 4).alias("department"), amount.alias("amount"))
    budgets = spark.createDataFrame([("d0", 500.0), ("d1", 20000.0), ("d2", 1e9), ("d0", 500.0)], "department string, monthly_limit double")
    near = budget.spend_to_date(tx, budgets, until_breach=True)
    want = budget.first_breaches(budget.spend_to_date(tx, budgets)).collect()
    assert len(want) == 2 and bag(budget.first_breaches(near).collect()) == bag(want)
    assert near.count() < 600
