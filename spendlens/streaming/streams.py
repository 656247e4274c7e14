"""Streaming jobs.

* ``policy_flag_stream`` and ``invoice_audit_stream`` are stateless per-row
  projections written to file sinks; the sink's commit log plus the
  checkpoint make them exactly-once across restarts.
* ``duplicate_invoice_stream`` keeps per-(vendor, amount) state with
  ``applyInPandasWithState``.  State is keyed by (vendor, amount, time
  bucket) with buckets as wide as the duplicate window: a payment's
  predecessor within the window lies in its own or the previous bucket, so
  each payment is sent to its bucket as a member and to the next bucket as a
  ghost predecessor.  A late payment can change the decision of a later one;
  revised decisions are appended with a growing version and the final table
  keeps the latest version of each payment.  State is dropped once the
  watermark (21 days by default) passes the end of its bucket.
* ``budget_breach_stream`` stages each micro-batch idempotently under its
  batch id, partitioned by month, and recomputes the breach of every
  department-month the batch touched from those months' staged rows only
  (partition pruning); the final table keeps each department-month's latest
  result.  The months of one batch are a short list collected per batch.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendlens import schemas
from spendlens.functions.columns import event_time
from spendlens.functions.tables import ensure_checkpoint_dir, shared_dir
from spendlens.functions.workers import ship_package_by_value
from spendlens.operators import audit as audit_ops
from spendlens.operators import budget, detect
from spendlens.policy import Policy


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None):
    """A file stream over ``path`` (a folder, a file or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not path.endswith("/"):
        path = path[:-1] + "[t]"
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def policy_flag_stream(
    spark: SparkSession, source: str, out_dir: str | None = None, policy: Policy = detect.DEFAULT_POLICY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Flag each payment with the three stateless policy flags as it arrives."""
    root = out_dir or shared_dir(spark, "policy_flag_stream")
    s = stream_table(spark, source, schemas.TRANSACTIONS, max_files_per_trigger)
    flagged = detect.flag_off_hours(detect.flag_uncategorized(detect.flag_no_po(s, policy), policy), policy)
    out = flagged.select("transaction_id", "no_po_violation", "high_uncategorized_violation", "off_hours_violation")
    q = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/flags")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(f"{root}/flags")


INVOICE_STREAM_COLUMNS = (
    "submission_id", "received_at", "invoice_number", "vendor_name", "amount", "risk_score", "risk_level",
    "violations", "recommended_action", "explanation",
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def invoice_audit_stream(
    spark: SparkSession, source: str, policy: Policy, out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Audit submissions as they arrive; quarantine non-object payloads once."""
    root = out_dir or shared_dir(spark, "invoice_audit_stream")
    s = stream_table(spark, source, SUBMISSIONS, max_files_per_trigger)
    audited = audit_ops.audit_invoices(audit_ops.normalize_invoices(s, keep=("received_at",)), policy,
                                       keep=("received_at",))
    results = (
        audited.select(*INVOICE_STREAM_COLUMNS).writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint-audits")
        .option("path", f"{root}/audits")
        .trigger(availableNow=True)
        .start()
    )
    quarantine = (
        audit_ops.quarantine_payloads(s).writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint-quarantine")
        .option("path", f"{root}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    _run(results)
    _run(quarantine)
    return spark.read.parquet(f"{root}/audits")


DAY_SECONDS = 86400


def wall_seconds(t) -> F.Column:
    """Seconds since 1970-01-01 00:00:00 on the wall clock (no time zone)."""
    return (
        F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * DAY_SECONDS
        + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    )


DUP_OUT = T.StructType(
    [
        T.StructField("vendor_name", T.StringType()),
        T.StructField("amount_key", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("occ", T.IntegerType()),
        T.StructField("is_duplicate_risk", T.BooleanType()),
        T.StructField("version", T.LongType()),
    ]
)
DUP_STATE = T.StructType(
    [
        T.StructField("m_vendor", T.ArrayType(T.StringType())),
        T.StructField("m_amount", T.ArrayType(T.StringType())),
        T.StructField("m_t", T.ArrayType(T.LongType())),
        T.StructField("m_id", T.ArrayType(T.StringType())),
        T.StructField("m_occ", T.ArrayType(T.IntegerType())),
        T.StructField("m_dup", T.ArrayType(T.BooleanType())),
        T.StructField("g_vendor", T.ArrayType(T.StringType())),
        T.StructField("g_amount", T.ArrayType(T.StringType())),
        T.StructField("g_t", T.ArrayType(T.LongType())),
        T.StructField("g_id", T.ArrayType(T.StringType())),
        T.StructField("version", T.LongType()),
    ]
)


def _duplicate_state_fn(window_seconds: int, bucket_seconds: int):
    """State function for one (shard, bucket) key.

    Members are the key's own payments, ghosts the previous bucket's.  After
    each batch every member's decision is recomputed from its immediate
    predecessor among members and ghosts of the same (vendor, amount);
    changed or new decisions are emitted with the key's next version number.
    """

    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        _shard, bucket = key
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists:
            mv, ma, mt, mi, mo, md, gv, ga, gt, gi, version = state.get
            members = [[v, a, int(t), i, int(o), bool(d)] for v, a, t, i, o, d in zip(mv, ma, mt, mi, mo, md)]
            ghosts = [(v, a, int(t), i) for v, a, t, i in zip(gv, ga, gt, gi)]
        else:
            members, ghosts, version = [], [], 0
        seen: dict = {}
        for v, a, t, i, o, _ in members:
            seen[(v, a, t, i)] = max(seen.get((v, a, t, i), -1), o)
        for pdf in batches:
            cols = zip(pdf["role"], pdf["vendor_name"], pdf["amount_key"], pdf["t"], pdf["transaction_id"])
            for role, v, a, t, i in cols:
                t = int(t)
                if role == "ghost":
                    ghosts.append((v, a, t, i))
                else:
                    o = seen.get((v, a, t, i), -1) + 1
                    seen[(v, a, t, i)] = o
                    members.append([v, a, t, i, o, None])
        groups: dict = {}
        for v, a, t, i in ghosts:
            groups.setdefault((v, a), []).append((t, "" if i is None else i, 0, -1, None))
        for n, (v, a, t, i, o, _) in enumerate(members):
            groups.setdefault((v, a), []).append((t, "" if i is None else i, 1, o, n))
        version += 1
        changed = []
        for entries in groups.values():
            entries.sort(key=lambda e: e[:4])
            prev = None
            for t, _i, _kind, _o, n in entries:
                if n is not None:
                    new = prev is not None and t - prev <= window_seconds
                    m = members[n]
                    if m[5] is None or m[5] != new:
                        changed.append((m[0], m[1], m[3], m[2], m[4], new, version))
                        m[5] = new
                prev = t
        state.update(
            tuple([m[k] for m in members] for k in range(6))
            + tuple([g[k] for g in ghosts] for k in range(4))
            + (version,)
        )
        state.setTimeoutTimestamp((int(bucket) + 1) * bucket_seconds * 1000)
        if changed:
            yield pd.DataFrame(changed, columns=[f.name for f in DUP_OUT.fields])

    return fn


def duplicate_invoice_stream(
    spark: SparkSession, source: str, out_dir: str | None = None, policy: Policy = detect.DEFAULT_POLICY,
    late_days: int = 21, shards: int = 32, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Same-vendor, same-amount payments within the window, as payments stream in.

    State is keyed by (shard, bucket), the shard being a hash of (vendor,
    amount): every (vendor, amount) pair stays within one key, while a busy
    vendor's amounts spread over ``shards`` keys.  Raise ``shards`` with the
    input rate so one key holds at most a few hundred thousand payments.
    """
    root = out_dir or shared_dir(spark, "duplicate_invoice_stream")
    ship_package_by_value()
    window_seconds = int(policy.duplicate_window_hours * 3600)
    bucket_seconds = window_seconds
    s = stream_table(spark, source, schemas.TRANSACTIONS, max_files_per_trigger)
    amount_key = F.when(F.col("amount") == 0, F.lit("0.0")).otherwise(F.col("amount").cast("string"))
    rows = (
        s.select("transaction_id", "vendor_name", amount_key.alias("amount_key"),
                 event_time("timestamp").alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .withColumn("t", wall_seconds(F.col("event_time")))
        .withColumn("_wm", F.col("event_time").cast("timestamp"))
        .withWatermark("_wm", f"{late_days} days")
    )
    bucket = F.floor(F.col("t") / bucket_seconds).cast("long")
    roles = F.array(
        F.struct(F.lit("member").alias("role"), bucket.alias("bucket")),
        F.struct(F.lit("ghost").alias("role"), (bucket + 1).alias("bucket")),
    )
    keyed = rows.withColumn("_r", F.explode(roles)).select(
        F.pmod(F.xxhash64("vendor_name", "amount_key"), F.lit(shards)).alias("shard"),
        F.col("_r.bucket").alias("bucket"),
        F.col("_r.role").alias("role"),
        "vendor_name",
        "amount_key",
        "t",
        "transaction_id",
        "_wm",
    )
    decisions = keyed.groupBy("shard", "bucket").applyInPandasWithState(
        _duplicate_state_fn(window_seconds, bucket_seconds),
        DUP_OUT,
        DUP_STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    q = (
        decisions.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/decisions")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return latest_decisions(spark.read.parquet(f"{root}/decisions"))


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """The latest decision of each payment (an aggregate, so a hot key is fine)."""
    latest = decisions.groupBy("vendor_name", "amount_key", "transaction_id", "t", "occ").agg(
        F.max_by("is_duplicate_risk", "version").alias("is_duplicate_risk")
    )
    days = F.floor(F.col("t") / DAY_SECONDS).cast("int")
    secs = (F.col("t") - days.cast("long") * DAY_SECONDS).cast("int")
    ts = F.make_timestamp_ntz(
        F.year(F.date_add(F.lit("1970-01-01").cast("date"), days)),
        F.month(F.date_add(F.lit("1970-01-01").cast("date"), days)),
        F.dayofmonth(F.date_add(F.lit("1970-01-01").cast("date"), days)),
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )
    return latest.select("transaction_id", ts.alias("event_time"), "is_duplicate_risk")


def budget_breach_stream(
    spark: SparkSession, source: str, budgets: DataFrame, out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """First payment per department and month whose spend to date exceeds the
    monthly budget, as payments stream in (late payments included)."""
    root = out_dir or shared_dir(spark, "budget_breach_stream")
    ensure_checkpoint_dir(spark)
    staged = f"{root}/staged"
    results = f"{root}/breaches"
    limits = budgets.select("department", "monthly_limit")
    s = stream_table(spark, source, schemas.TRANSACTIONS, max_files_per_trigger)
    dated = budget.dated_payments(s).select("transaction_id", "timestamp", "department", "amount", "month")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("month").parquet(f"{staged}/batch_id={batch_id}")
        touched = batch.select("department", "month").distinct().checkpoint()
        months = [r.month for r in touched.select("month").distinct().collect()]
        history = (
            spark.read.parquet(staged)
            .where((F.col("batch_id") <= batch_id) & F.col("month").isin(months))
            .drop("batch_id", "month")
        )
        spent = budget.spend_to_date(history, limits, until_breach=True)
        spent = spent.join(touched, ["department", "month"], "left_semi")
        breaches = budget.first_breaches(spent)
        marked = touched.join(breaches, ["department", "month"], "left").withColumn("batch_id", F.lit(batch_id))
        marked.write.mode("overwrite").parquet(f"{results}/batch_id={batch_id}")

    q = (
        dated.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return final_breaches(spark.read.parquet(results))


def final_breaches(marked: DataFrame) -> DataFrame:
    latest = marked.groupBy("department", "month").agg(
        F.max_by(F.struct("breach_time", "transaction_id", "spend_to_date", "monthly_limit"), "batch_id").alias("_b")
    )
    return latest.where(F.col("_b.breach_time").isNotNull()).select(
        "department", "month", "_b.breach_time", "_b.transaction_id", "_b.spend_to_date", "_b.monthly_limit"
    ).withColumn("month", F.col("month").cast("date"))
