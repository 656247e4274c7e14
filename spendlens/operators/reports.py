"""Spend roll-ups over labelled payments: counts, department and vendor
spend, headline figures and the nested summary document.

All are hash aggregates with a partial (map-side) stage, so a hot vendor or
department costs no more than any other key.  Results that feed the nested
summary are small by construction (one row per label, department or top-k
vendor); they are assembled with a single aggregate over their union, never
with a join of one-row frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import cents, clean_amount, event_time, money_avg, money_sum
from spendlens.functions.names import mark_restricted
from spendlens.functions.tables import distinct_rows
from spendlens.policy import Policy


def anomaly_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("spark_risk_flag").agg(F.count(F.lit(1)).alias("count"))


def department_spend(df: DataFrame) -> DataFrame:
    """Total, mean (exact in cents, rounded) and id count per department."""
    return (
        df.groupBy("department")
        .agg(
            money_sum("amount").alias("total_spend"),
            money_avg("amount").alias("avg_spend"),
            F.count("transaction_id").alias("tx_count"),
        )
        .orderBy(F.col("total_spend").desc_nulls_last(), F.col("department").asc_nulls_last())
    )


def top_vendors(df: DataFrame, k: int = 10) -> DataFrame:
    """The k vendors with the highest total spend (a top-k, planned as a
    per-partition take-ordered followed by a final merge)."""
    return (
        df.groupBy(F.col("vendor_name").alias("vendor"))
        .agg(money_sum("amount").alias("total_spend"), F.count(F.lit(1)).alias("tx_count"))
        .orderBy(F.col("total_spend").desc_nulls_last(), F.col("vendor").asc_nulls_last())
        .limit(k)
    )


def spend_kpis(labelled: DataFrame) -> DataFrame:
    flagged = F.count_if(F.col("spark_risk_flag") != F.lit("NORMAL"))
    total = F.count(F.lit(1))
    return labelled.agg(
        total.alias("total_transactions"),
        flagged.alias("flagged_count"),
        F.round(F.try_divide(flagged * F.lit(100.0), total), 2).alias("anomaly_rate_pct"),
        money_sum("amount").alias("total_spend"),
    )


def anomaly_breakdown(counts: DataFrame) -> DataFrame:
    """Count and share of each non-NORMAL label, underscores shown as spaces.

    Runs on the per-label counts (at most six rows)."""
    non_normal = counts.where(F.col("spark_risk_flag") != F.lit("NORMAL"))
    share = F.col("count") / F.sum("count").over(Window.partitionBy())
    return non_normal.select(
        F.regexp_replace("spark_risk_flag", "_", " ").alias("anomaly_type"),
        F.col("count").cast("long").alias("count"),
        share.cast("double").alias("share"),
    )


def spend_summary(counts: DataFrame, departments: DataFrame, vendors: DataFrame) -> DataFrame:
    """One nested row: total rows, counts per label, flagged total, department
    spend and the top vendors (array order is part of the result)."""
    label_part = counts.select(
        F.struct(F.col("spark_risk_flag").alias("key"), F.col("count").cast("long").alias("value")).alias("_label"),
        F.lit(None).cast("struct<department:string,total_spend:double,avg_spend:double,tx_count:bigint>").alias("_dept"),
        F.lit(None).cast("struct<rank:int,vendor:string,total_spend:double,tx_count:bigint>").alias("_vendor"),
    )
    dept_part = departments.select(
        F.lit(None).cast("struct<key:string,value:bigint>").alias("_label"),
        F.struct("department", "total_spend", "avg_spend", F.col("tx_count").cast("long").alias("tx_count")).alias(
            "_dept"
        ),
        F.lit(None).cast("struct<rank:int,vendor:string,total_spend:double,tx_count:bigint>").alias("_vendor"),
    )
    w_rank = Window.orderBy(F.col("total_spend").desc_nulls_last(), F.col("vendor").asc_nulls_last())
    vendor_part = vendors.select(
        F.lit(None).cast("struct<key:string,value:bigint>").alias("_label"),
        F.lit(None).cast("struct<department:string,total_spend:double,avg_spend:double,tx_count:bigint>").alias("_dept"),
        F.struct(
            F.row_number().over(w_rank).cast("int").alias("rank"),
            "vendor",
            "total_spend",
            F.col("tx_count").cast("long").alias("tx_count"),
        ).alias("_vendor"),
    )
    parts = label_part.unionByName(dept_part).unionByName(vendor_part)
    dept_order = F.array_sort(
        F.collect_list("_dept"),
        lambda a, b: F.when(a["total_spend"].isNull() & b["total_spend"].isNull(), F.lit(0))
        .when(a["total_spend"].isNull(), F.lit(1))
        .when(b["total_spend"].isNull(), F.lit(-1))
        .when(a["total_spend"] > b["total_spend"], F.lit(-1))
        .when(a["total_spend"] < b["total_spend"], F.lit(1))
        .when(a["department"].isNull() & b["department"].isNull(), F.lit(0))
        .when(a["department"].isNull(), F.lit(1))
        .when(b["department"].isNull(), F.lit(-1))
        .when(a["department"] < b["department"], F.lit(-1))
        .when(a["department"] > b["department"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    vendor_order = F.transform(
        F.array_sort(F.collect_list("_vendor")),
        lambda v: F.struct(v["vendor"].alias("vendor"), v["total_spend"].alias("total_spend"), v["tx_count"].alias("tx_count")),
    )
    label_values = F.collect_list("_label")
    total = F.aggregate(label_values, F.lit(0).cast("long"), lambda acc, x: acc + x["value"])
    flagged = F.aggregate(
        label_values,
        F.lit(0).cast("long"),
        lambda acc, x: acc + F.when(x["key"] != F.lit("NORMAL"), x["value"]).otherwise(F.lit(0).cast("long")),
    )
    return parts.agg(
        total.alias("total_transactions"),
        F.map_from_entries(label_values).alias("anomalies"),
        flagged.alias("flagged_total_count"),
        dept_order.alias("department_spend"),
        vendor_order.alias("top_vendors"),
    )


def summary_rollups(labelled: DataFrame) -> DataFrame:
    """The three roll-ups behind the summary in one pass: a GROUPING SETS
    aggregate over (label), (department) and (vendor), tagged by ``gid``
    (3 = label, 5 = department, 6 = vendor)."""
    sets = [["spark_risk_flag"], ["department"], ["vendor_name"]]
    return labelled.groupingSets(sets, "spark_risk_flag", "department", "vendor_name").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("transaction_id").alias("n_ids"),
        money_sum("amount").alias("total_spend"),
        money_avg("amount").alias("avg_spend"),
    )


def split_rollups(rollups: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(label counts, department spend, top vendors) from :func:`summary_rollups`."""
    counts = rollups.where(F.col("gid") == 3).select("spark_risk_flag", F.col("n_rows").alias("count"))
    departments = (
        rollups.where(F.col("gid") == 5)
        .select("department", "total_spend", "avg_spend", F.col("n_ids").alias("tx_count"))
        .orderBy(F.col("total_spend").desc_nulls_last(), F.col("department").asc_nulls_last())
    )
    vendors = (
        rollups.where(F.col("gid") == 6)
        .select(F.col("vendor_name").alias("vendor"), "total_spend", F.col("n_rows").alias("tx_count"))
        .orderBy(F.col("total_spend").desc_nulls_last(), F.col("vendor").asc_nulls_last())
        .limit(10)
    )
    return counts, departments, vendors


def flagged_preview(flagged: DataFrame, n: int = 100) -> DataFrame:
    return flagged.orderBy(
        F.col("transaction_id").asc_nulls_first(),
        F.col("timestamp").asc_nulls_first(),
        F.col("spark_risk_flag").asc_nulls_first(),
    ).limit(n)


def planted_anomaly_recall(labelled: DataFrame) -> DataFrame:
    """Per planted kind: rows, rows flagged, rows given the same label, recall."""
    planted = F.count(F.lit(1))
    flagged = F.count_if(F.col("spark_risk_flag") != F.lit("NORMAL"))
    return labelled.groupBy("anomaly_flag").agg(
        planted.alias("planted_rows"),
        flagged.alias("flagged_rows"),
        F.count_if(F.col("spark_risk_flag") == F.col("anomaly_flag")).alias("same_label_rows"),
        (flagged / planted).cast("double").alias("recall"),
    )


def vendor_risk_profile(labelled: DataFrame, policy: Policy) -> DataFrame:
    """Per vendor: spend, payments, flagged payments by kind, restricted-list hit."""
    prof = (
        labelled.where(F.col("vendor_name").isNotNull())
        .groupBy("vendor_name")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            money_sum("amount").alias("total_spend"),
            F.count_if(F.col("spark_risk_flag") != F.lit("NORMAL")).alias("flagged_count"),
            F.count_if(F.col("spark_risk_flag") == F.lit("DUPLICATE_INVOICE")).alias("duplicate_count"),
            F.count_if(F.col("spark_risk_flag") == F.lit("POLICY_LIMIT_NO_PO")).alias("no_po_count"),
        )
    )
    return mark_restricted(prof, "vendor_name", policy, "restricted")


def approx_vendor_count(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vendors per department (fixed memory per group)."""
    return df.groupBy("department").agg(
        F.approx_count_distinct("vendor_name", rsd).cast("long").alias("vendors_approx")
    )


def category_amount_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of amount per category (Greenwald-Khanna summaries,
    relative rank error 1/accuracy, bounded memory per group)."""
    a = clean_amount(F.col("amount"))
    q = F.percentile_approx(a, [0.5, 0.9, 0.99], accuracy)
    return (
        df.groupBy("category")
        .agg(q.alias("_q"))
        .select(
            "category",
            F.col("_q")[0].alias("p50_amount"),
            F.col("_q")[1].alias("p90_amount"),
            F.col("_q")[2].alias("p99_amount"),
        )
    )


def vendor_duplicate_exposure(labelled: DataFrame) -> DataFrame:
    """Per vendor: payments labelled as duplicates and the dollars they carry,
    the amount at risk of having been paid twice, largest first."""
    dups = labelled.where(F.col("spark_risk_flag") == F.lit("DUPLICATE_INVOICE"))
    return (
        dups.groupBy("vendor_name")
        .agg(
            F.count(F.lit(1)).alias("duplicate_payments"),
            F.coalesce(money_sum("amount"), F.lit(0.0)).alias("duplicate_amount"),
            F.countDistinct("invoice_number").alias("invoice_numbers"),
        )
        .orderBy(F.col("duplicate_amount").desc(), F.col("vendor_name").asc_nulls_last())
    )


def vendor_payment_velocity(df: DataFrame) -> DataFrame:
    """Per vendor and day, payments and dollars against the daily means of the
    30 days before, in which days without a payment count as zero."""
    paid = df.withColumn("day", F.to_date(event_time("timestamp"))).where("vendor_name IS NOT NULL AND day IS NOT NULL")
    days = paid.groupBy("vendor_name", "day").agg(
        F.count("*").alias("payments"), F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("_sum")
    )
    before = Window.partitionBy("vendor_name").orderBy(F.unix_date("day")).rangeBetween(-30, -1)
    out = days.select(
        "vendor_name", "day", "payments",
        F.col("_sum").cast("double").alias("dollars"),
        (F.coalesce(F.sum("payments").over(before), F.lit(0)) / 30.0).alias("mean_payments"),
        (F.coalesce(F.sum("_sum").over(before), F.lit(0)).cast("double") / 30.0).alias("mean_dollars"),
    )
    return out.withColumn("payments_ratio", F.when(F.col("mean_payments") > 0, F.col("payments") / F.col("mean_payments"))).withColumn(
        "dollars_ratio", F.when(F.col("mean_dollars") > 0, F.col("dollars") / F.col("mean_dollars"))
    )


def late_arrival_report(df: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per department and month, payments stored more than a day after a later
    payment, and how many minutes they were behind.

    The latest time before each payment comes from the payments stored in the
    same hour and, for all minutes before, from one value per hour.
    """
    paid = distinct_rows(df).withColumn("t", event_time("timestamp")).where("t IS NOT NULL")
    places = arrivals.groupBy("transaction_id").agg(F.min(F.struct("arrived_at", "arrival_id")).alias("place"))
    stored = paid.groupBy("transaction_id").agg(F.max("t").alias("t")).join(places, "transaction_id")
    stored = stored.withColumn("minute", F.date_trunc("minute", "place.arrived_at"))
    minutes = stored.groupBy("minute").agg(F.max("t").alias("t"))
    until = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("minute", F.max("t").over(until).alias("before"))
    within = Window.partitionBy("minute").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    latest = stored.withColumn("same_minute", F.max("t").over(within)).join(minutes, "minute")
    latest = latest.select("transaction_id", F.greatest("same_minute", "before").alias("latest"))
    behind = F.timestamp_diff("SECOND", F.col("t"), F.col("latest")) / 3600.0
    late = F.when(behind > 24, behind)
    return (
        paid.join(latest, "transaction_id").where("department IS NOT NULL")
        .groupBy("department", F.trunc(F.to_date("t"), "month").alias("month"))
        .agg(F.count("*").alias("payments"), F.count(late).alias("late_payments"),
             F.avg(late).alias("mean_hours_behind"), F.max(late).alias("max_hours_behind"))
    )
