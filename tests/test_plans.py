"""Physical-plan properties that matter at scale."""

import pytest

from spendlens.functions.columns import event_time
from spendlens.plans import audit, detection, evaluation, preparation
from tests.conftest import SF


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [detection.detect_anomalies, detection.duplicate_invoices, detection.duplicate_chains,
     detection.department_budget, detection.flagged_transactions, audit.audit_invoices,
     preparation.build_examples, evaluation.exact_match_accuracy],
)
def test_no_single_partition_exchange_on_full_data(spark, job):
    plan = physical(job(spark, SF))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    [detection.detect_anomalies, detection.department_budget, audit.audit_invoices, preparation.build_examples,
     evaluation.parse_model_output, evaluation.confusion_matrix],
)
def test_jvm_only(spark, job):
    plan = physical(job(spark, SF))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_filter_and_pruning_reach_scan(spark):
    plan = physical(preparation.clean_ledger(spark, SF))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "ledger_lines" in line]
    assert scan and "IsNotNull(PURPOSE)" in scan[0]
    assert "OFFICE" not in scan[0] and "POSTED_DATE" not in scan[0]
    flagged = [line for line in physical(detection.flagged_transactions(spark, SF)).splitlines()
               if "FileScan parquet" in line]
    assert flagged and all("description" not in line and "employee_id" not in line for line in flagged)


def test_small_sides_never_shuffle_the_large_side(spark):
    for df in (preparation.map_taxonomy(spark, SF), detection.category_zscore(spark, SF),
               detection.monthly_department_spend(spark, SF)):
        plan = physical(df)
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_payment_times_are_read_in_one_go(spark):
    texts = ["2025-2-3 4:5:6", "2024-02-29 23:59:59", "2023-02-29 1:1:1", "2025-01-01 24:00:00", "2025-01-01", "2025-01-01 10:00:00Z", " 2025-01-01 10:00:00", None]
    rows = spark.createDataFrame([(t,) for t in texts], "stamp string").select(event_time("stamp").cast("string")).collect()
    assert [r[0] for r in rows] == ["2025-02-03 04:05:06", "2024-02-29 23:59:59"] + [None] * 6
    assert str(event_time("stamp")).count("stamp") - str(event_time("stamp")).count("timestamp") == 2  # once to check, once to read
