"""Department budgets: monthly spend against limits, spend to date at each
payment, and the first payment that breaches the budget.

Spend to date is a running sum per (department, month).  A window over that
key alone would give each department-month to one task, so the running sum
is computed per (department, month, minute) and each minute gets a carry
record holding the month's total before that minute (from a small per-minute
aggregate).  The sum is exact: amounts are added as decimals of cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import cents, event_time, money_sum
from spendlens.functions.tables import attach_small, small_copy


def _budgets(budgets: DataFrame) -> DataFrame:
    return budgets.select("department", F.col("monthly_limit").cast("double").alias("monthly_limit"))


def dated_payments(transactions: DataFrame) -> DataFrame:
    """Payments with a readable time and a department, with ``event_time`` and ``month``."""
    t = event_time(F.col("timestamp"))
    return (
        transactions.withColumn("event_time", t)
        .where(F.col("event_time").isNotNull() & F.col("department").isNotNull())
        .withColumn("month", F.trunc(F.to_date("event_time"), "month"))
    )


def monthly_department_spend(transactions: DataFrame, budgets: DataFrame) -> DataFrame:
    monthly = dated_payments(transactions).groupBy("department", "month").agg(
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("total_spend"),
        F.count(F.lit(1)).alias("tx_count"),
    )
    out = attach_small(monthly, _budgets(budgets), "department", ["monthly_limit"])
    return out.withColumn(
        "over_budget", F.coalesce(F.col("total_spend") > F.col("monthly_limit"), F.lit(False))
    ).select("department", "month", "total_spend", "tx_count", "monthly_limit", "over_budget")


def breach_minutes(minutes: DataFrame, budgets: DataFrame) -> DataFrame:
    """The minutes in which a department can first exceed its budget in a month.

    ``minutes`` has the spend before each (``_c``), in it (``_m``) and its positive
    part (``_up``).  A month's first breach is at the latest in the first minute that
    ends above the limit, and in one whose positive amounts reach above it."""
    lowest = _budgets(budgets).groupBy("department").agg(F.min("monthly_limit").alias("_limit"))
    start, none = F.coalesce("_c", F.lit(0)), F.lit(0)
    above = {"_can": start + F.coalesce("_up", none), "_sure": start + F.coalesce("_m", none)}
    rated = attach_small(minutes, lowest, "department", ["_limit"])
    rated = rated.withColumns({name: F.round(top, 2).cast("double") > F.col("_limit") for name, top in above.items()})
    sure = F.min(F.when(F.col("_sure"), F.col("_minute"))).over(Window.partitionBy("department", "month"))
    return rated.withColumn("_last", sure).where("_can AND (_last IS NULL OR _minute <= _last)").select(*minutes.columns)


def spend_to_date(transactions: DataFrame, budgets: DataFrame, points: int = 20, until_breach: bool = False) -> DataFrame:
    """Each payment's department spend so far in its month (payments at the
    same time and id included), the limit, whether it exceeds it, and points.

    With ``until_breach``, only the payments of the few minutes that can hold the
    first breach of a department and month are sorted and returned."""
    rows = dated_payments(transactions).withColumn("_c", cents("amount")).withColumn(
        "_minute", F.date_trunc("minute", F.col("event_time"))
    )
    minute = ["department", "month", "_minute"]
    per_minute = rows.groupBy(*minute).agg(F.sum("_c").alias("_m"), F.sum(F.greatest("_c", F.lit(0))).alias("_up"))
    before = Window.partitionBy("department", "month").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    per_minute = per_minute.withColumn("_c", F.sum("_m").over(before))
    if until_breach:
        per_minute, small = small_copy(breach_minutes(per_minute, budgets))
        wanted = per_minute.select(*minute)
        rows = rows.join(F.broadcast(wanted) if small else wanted, minute, "left_semi")
    carry = (
        per_minute.where(F.col("_c").isNotNull())
        .select("department", "month", "_minute", "_c", F.lit(0).alias("_ord"))
    )
    both = rows.withColumn("_ord", F.lit(1)).unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy("department", "month", "_minute").orderBy("_ord", "event_time", "transaction_id")
    running = both.withColumn("_s", F.sum("_c").over(w)).where(F.col("_ord") == 1)
    running = running.withColumn("spend_to_date", F.round(F.coalesce(F.col("_s"), F.lit(0)), 2).cast("double"))
    out = attach_small(running, _budgets(budgets), "department", ["monthly_limit"])
    fired = F.coalesce(F.col("spend_to_date") > F.col("monthly_limit"), F.lit(False))
    return (
        out.withColumn("fired", fired)
        .withColumn("points", F.when(fired, F.lit(points)).otherwise(F.lit(0)))
        .drop("_c", "_minute", "_ord", "_s", "_m")
    )


def first_breaches(spent: DataFrame) -> DataFrame:
    """The first firing payment (by time, then id) of each department and month."""
    first = F.min(F.struct("event_time", "transaction_id", "spend_to_date", "monthly_limit"))
    return (
        spent.where(F.col("fired"))
        .groupBy("department", "month")
        .agg(first.alias("_f"))
        .select(
            "department",
            "month",
            F.col("_f.event_time").alias("breach_time"),
            F.col("_f.transaction_id").alias("transaction_id"),
            F.col("_f.spend_to_date").alias("spend_to_date"),
            F.col("_f.monthly_limit").alias("monthly_limit"),
        )
    )
