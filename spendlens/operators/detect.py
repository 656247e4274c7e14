"""Batch anomaly detection over payment records.

One label per payment, first match wins: a duplicate payment (same vendor and
exact amount within 48 hours of the previous one), a large payment without a
purchase order, a high-value payment booked as exactly ``Uncategorized``, an
off-hours employee reimbursement, a statistical outlier within its category,
else ``NORMAL``.

Scale notes
-----------
* Category statistics are a tiny aggregate; up to a few hundred rows they
  become literal lookups in the plan, beyond that a size-checked broadcast
  (or shuffle) join.
* The duplicate test needs the previous payment of the same (vendor, amount).
  A window partitioned by that key alone would put a hot vendor/amount pair in
  one task, so the window is partitioned by (vendor, amount, day).  The first
  payment of each day gets its predecessor from a one-row-per-group carry
  record (the latest time of the nearest earlier day), computed from a
  per-(key, day) aggregate.  Days on which a pair is busy are split further,
  by moment and hash (:func:`_previous_when_busy`).  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import clean_amount, event_time, null_false
from spendlens.functions.tables import attach_small, ensure_checkpoint_dir, join_small
from spendlens.policy import Policy

LABELS = (
    "DUPLICATE_INVOICE",
    "POLICY_LIMIT_NO_PO",
    "UNCATEGORIZED_HIGH_VALUE",
    "OFF_HOURS_HIGH_SPEND",
    "STATISTICAL_OUTLIER",
    "NORMAL",
)

DEFAULT_POLICY = Policy()


def with_event_time(df: DataFrame, text_col: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Parse the payment-time text once; unreadable text gives NULL."""
    return df.withColumn(out, event_time(F.col(text_col)))


def no_po_predicate(amount: Column, po_number: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return null_false((clean_amount(amount) > F.lit(policy.mandatory_po_threshold)) & po_number.isNull())


def uncategorized_predicate(amount: Column, category: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return null_false(
        (clean_amount(amount) > F.lit(policy.high_risk_uncategorized_threshold)) & (category == F.lit("Uncategorized"))
    )


def off_hours_predicate(t: Column, method: Column, amount: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return null_false(
        F.hour(t).between(policy.off_hours_start_hour, policy.off_hours_end_hour)
        & (method == F.lit("Employee Expense Reimbursement"))
        & (clean_amount(amount) > F.lit(policy.off_hours_max_amount))
    )


def flag_no_po(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return df.withColumn("no_po_violation", no_po_predicate(F.col("amount"), F.col("po_number"), policy))


def flag_uncategorized(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return df.withColumn(
        "high_uncategorized_violation", uncategorized_predicate(F.col("amount"), F.col("category"), policy)
    )


def flag_off_hours(df: DataFrame, policy: Policy = DEFAULT_POLICY, time_col: str = "event_time") -> DataFrame:
    if time_col not in df.columns:
        df = with_event_time(df, out=time_col)
    return df.withColumn(
        "off_hours_violation",
        off_hours_predicate(F.col(time_col), F.col("payment_method"), F.col("amount"), policy),
    )


def category_stats(df: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of amount per exact category text.

    NULL and NaN amounts are left out; every row counts in ``tx_rows``.
    """
    a = clean_amount(F.col("amount"))
    return df.groupBy("category").agg(
        F.avg(a).alias("cat_avg_amount"),
        F.stddev_samp(a).alias("cat_stddev_amount"),
        F.count(F.lit(1)).alias("tx_rows"),
    )


def category_zscore(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Add ``z_score``: distance from the category mean in sample standard deviations.

    0 when the deviation is NULL or 0 or the amount is missing; never NULL.
    The per-category table is attached null-safely so NULL categories form a
    group.
    """
    stats = category_stats(df) if stats is None else stats
    joined = attach_small(df, stats, "category", ["cat_avg_amount", "cat_stddev_amount"])
    a = clean_amount(F.col("amount"))
    z = F.when(
        (F.col("cat_stddev_amount") > 0) & a.isNotNull(),
        (a - F.col("cat_avg_amount")) / F.col("cat_stddev_amount"),
    ).otherwise(F.lit(0.0))
    return joined.withColumn("z_score", z).drop("cat_avg_amount", "cat_stddev_amount")


# Columns that break ties between rows sharing key, time and id, so the label
# a row gets never depends on the order in which tied rows arrive.  These are
# the columns reported next to a label; rows equal in all of them are
# interchangeable in every output.
TIE_BREAK = ("invoice_number", "department", "category", "po_number", "payment_method", "anomaly_flag")


#: Payments of one vendor and amount on one day that a single task may sort.
BUSY_ROWS = 100_000


def previous_in_group(
    df: DataFrame,
    key_cols: list[str],
    time_col: str,
    order_col: str,
    out: str = "prev_time",
    tie_break: tuple[str, ...] = (),
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Add ``out`` = time of the previous row of the same key, ordered by
    (time NULLs first, ``order_col``, then ``tie_break`` columns).

    Exact, and free of per-key skew: see the module notes.
    """
    time, days_of = F.col(time_col), [*key_cols, "_day"]
    # Rows without a time come first and follow none with one, so any place before all days does.
    timeless = -F.lit(1 << 30) - F.pmod(F.xxhash64(order_col), F.lit(4096)).cast("int")
    base = df.withColumn("_day", F.coalesce(F.unix_date(F.to_date(time)), timeless)).withColumn("_real", F.lit(True))
    ensure_checkpoint_dir(df.sparkSession)
    days = base.groupBy(*days_of).agg(F.max(time).alias("_last"), F.count("*").alias("_rows")).checkpoint()
    carry = days.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*key_cols).orderBy("_day")))
    carry = carry.where("_carry IS NOT NULL").select(*days_of, F.col("_carry").alias(time_col), F.lit(False).alias("_real"))
    busy = days.where((F.col("_rows") > busy_rows) & F.col("_last").isNotNull()).select(F.struct(*days_of).alias("_group"), F.lit(True).alias("_busy"))

    crowded = None
    if not busy.isEmpty():
        base, carry = (join_small(d.withColumn("_group", F.struct(*days_of)), busy, "_group").drop("_group") for d in (base, carry))
        crowded = _previous_when_busy(
            base.where("_busy").drop("_busy"), carry.where("_busy"), days_of, time_col, [order_col, *tie_break], out
        )
        base, carry = (d.where("_busy IS NULL").drop("_busy") for d in (base, carry))
    both = base.unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(*days_of).orderBy(
        time.asc_nulls_first(), F.col("_real").asc(), *[F.col(c).asc_nulls_first() for c in (order_col, *tie_break)]
    )
    found = both.withColumn(out, F.lag(time_col).over(w)).where("_real")
    return (found if crowded is None else found.unionByName(crowded)).drop("_real", "_day")


def _previous_when_busy(rows: DataFrame, carry: DataFrame, days_of: list[str], time_col: str, order: list[str], out: str) -> DataFrame:
    """``rows`` with ``out`` for days with very many rows of one key.

    A row's predecessor has the same time, unless the row is the first of its
    moment.  So only moments are put in order, a day of which has few, and the rows
    of a moment are spread by hash to find the first."""
    spread = F.pmod(F.xxhash64(*order), F.lit(64)).cast("int")
    moments = rows.groupBy(*days_of, time_col).agg(F.min(F.struct(*order, spread.alias("_spread"))).alias("_first"))
    moments = moments.unionByName(carry.select(*days_of, time_col), allowMissingColumns=True)
    moments = moments.withColumn("_before", F.lag(time_col).over(Window.partitionBy(*days_of).orderBy(time_col))).where("_first IS NOT NULL")
    place = F.struct(*days_of, time_col, "_spread").alias("_place")
    moments = moments.withColumn("_spread", F.col("_first._spread")).select(place, "_before", F.lit(True).alias("_has_first"))
    first = Window.partitionBy("_place").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = rows.withColumn("_spread", spread).withColumn("_place", place).withColumn("_nth", F.row_number().over(first))
    before = F.when((F.col("_nth") == 1) & F.col("_has_first"), F.col("_before")).otherwise(F.col(time_col))
    return rows.join(moments, "_place", "left").withColumn(out, before).drop("_place", "_before", "_has_first", "_nth", "_spread")


def duplicate_invoices(
    df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    time_col: str = "event_time",
    amount_col: str = "amount",
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Add ``prev_time``, ``time_diff_hours`` and ``is_duplicate_risk``.

    Rows are grouped by (vendor_name, amount) with NULL equal to NULL and NaN
    equal to NaN, and ordered by time then transaction_id.  A row is a risk
    when the previous row of its group is at most the window earlier.
    Invoice numbers play no part.
    """
    if time_col not in df.columns:
        df = with_event_time(df, out=time_col)
    key = "_dup_amount"
    keyed = df.withColumn(key, F.col(amount_col))
    ties = tuple(c for c in TIE_BREAK if c in df.columns)
    out = previous_in_group(keyed, ["vendor_name", key], time_col, "transaction_id", tie_break=ties, busy_rows=busy_rows).drop(key)
    diff = F.timestamp_diff("SECOND", F.col("prev_time"), F.col(time_col)) / F.lit(3600.0)
    return out.withColumn("time_diff_hours", diff).withColumn(
        "is_duplicate_risk", null_false(F.col("time_diff_hours") <= F.lit(policy.duplicate_window_hours))
    )


def detect_anomalies(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Label every payment with exactly one ``spark_risk_flag``.

    Adds ``event_time`` (parsed once), ``amount`` with NaN as NULL, ``z_score``,
    the duplicate columns, the three policy flags and the label.
    """
    base = with_event_time(df).withColumn("amount", clean_amount(F.col("amount")))
    scored = category_zscore(base)
    dup = duplicate_invoices(scored, policy)
    flagged = flag_off_hours(flag_uncategorized(flag_no_po(dup, policy), policy), policy)
    label = (
        F.when(F.col("is_duplicate_risk"), F.lit(LABELS[0]))
        .when(F.col("no_po_violation"), F.lit(LABELS[1]))
        .when(F.col("high_uncategorized_violation"), F.lit(LABELS[2]))
        .when(F.col("off_hours_violation"), F.lit(LABELS[3]))
        .when(F.col("z_score") > F.lit(policy.zscore_threshold), F.lit(LABELS[4]))
        .otherwise(F.lit(LABELS[5]))
    )
    return flagged.withColumn("spark_risk_flag", label)


def flagged_transactions(labelled: DataFrame) -> DataFrame:
    """Non-NORMAL rows with the eleven review columns; ``timestamp`` is the parsed time."""
    return labelled.where(F.col("spark_risk_flag") != F.lit("NORMAL")).select(
        "transaction_id",
        "invoice_number",
        F.col("event_time").alias("timestamp"),
        "vendor_name",
        "department",
        "category",
        "amount",
        "po_number",
        "payment_method",
        "z_score",
        "spark_risk_flag",
    )


def duplicate_chains(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Maximal runs of same-vendor, same-amount payments, each at most the
    window after the previous one; one row per run of two or more.

    Payments are first counted per moment; a run starts at a moment further than
    the window from the one before.
    """
    time = F.col("event_time")
    if "event_time" not in df.columns:
        df = with_event_time(df)
    key = ["vendor_name", "amount"]
    moments = df.where(time.isNotNull()).groupBy(*key, time).agg(F.count("*").alias("n"))
    in_order = Window.partitionBy(*key).orderBy(time)
    gap = F.timestamp_diff("SECOND", F.lag(time).over(in_order), time) / 3600.0
    starts = moments.withColumn("start", F.when(~null_false(gap <= policy.duplicate_window_hours), time))
    chains = starts.withColumn("first_time", F.last("start", ignorenulls=True).over(in_order)).groupBy(*key, "first_time").agg(
        F.sum("n").alias("chain_rows"), F.max(time).alias("last_time")
    )
    span = F.timestamp_diff("SECOND", F.col("first_time"), F.col("last_time")) / 3600.0
    return chains.where("chain_rows >= 2").select(*key, "first_time", "last_time", "chain_rows", span.alias("span_hours"))
