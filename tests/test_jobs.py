"""End-to-end jobs write what they promise and return consistent rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spendlens.plans import audit, detection, jobs
from tests.conftest import ODD, SF, TINY, bag


def test_spend_anomaly_job_writes_summary_and_flagged(spark):
    out = tempfile.mkdtemp(prefix="job-")
    flagged = jobs.spend_anomaly_job(spark, ODD, out)
    assert bag(flagged.collect()) == bag(detection.flagged_transactions(spark, ODD).collect())
    summary = spark.read.json(f"{out}/spend_summary")
    assert summary.count() == 1
    assert bag(detection.spend_summary(spark, ODD).select("total_transactions").collect()) == bag(
        summary.select(F.col("total_transactions").cast("long")).collect()
    )


def test_invoice_audit_job_quarantines_non_objects(spark):
    out = tempfile.mkdtemp(prefix="job-")
    res = jobs.invoice_audit_job(spark, ODD, out)
    q = spark.read.parquet(f"{out}/quarantine")
    n = spark.read.parquet(f"{ODD}/invoice_submissions.parquet").count()
    assert res.count() + q.count() == n
    assert res.count() == res.select("submission_id").distinct().count()
    again = jobs.invoice_audit_job(spark, ODD, tempfile.mkdtemp(prefix="job-"))
    assert bag(again.collect()) == bag(res.collect())


def test_holdout_evaluation_job_report(spark):
    out = tempfile.mkdtemp(prefix="job-")
    row = jobs.holdout_evaluation_job(spark, SF, "tuned-adapter", out).collect()[0]
    from spendlens.plans import evaluation

    acc = [r for r in evaluation.exact_match_accuracy(spark, SF).collect() if r.model_name == "tuned-adapter"][0]
    assert row.evaluation_dataset_size == acc.samples and row.exact_match_pct == acc.accuracy_pct
    report = spark.read.json(f"{out}/report").collect()[0]
    assert len(report.category_confusion) > 0 and len(report.risk_metrics) > 0


def test_build_training_set_laws(spark):
    out = tempfile.mkdtemp(prefix="job-")
    rows = jobs.build_training_set(spark, SF, out, max_train=200, max_eval=40).collect()
    for split, cap in (("train", 200), ("eval", 40)):
        part = [r for r in rows if r.split == split]
        assert sum(1 for r in part if r.source == "injected") == cap * 15 // 100
        assert sum(1 for r in part if r.source == "real") == cap - cap * 15 // 100
    assert os.path.isdir(f"{out}/examples/split=train") and os.path.isdir(f"{out}/examples/split=eval")
    assert os.path.isdir(f"{out}/unseen_categories")


def test_ingest_is_idempotent(spark):
    out = tempfile.mkdtemp(prefix="job-")
    first = bag(jobs.ingest_transactions(spark, ODD, out).collect())
    second = bag(jobs.ingest_transactions(spark, ODD, out).collect())
    assert first == second
    assert all(v == 1 for v in first.values())
    assert spark.read.parquet(f"{out}/quarantine").where(F.col("reason").isNull()).count() == 0


def test_run_stages_skips_finished_work(spark):
    out = tempfile.mkdtemp(prefix="job-")
    first = {r.stage: r.status for r in jobs.run_stages(spark, TINY, out).collect()}
    second = {r.stage: r.status for r in jobs.run_stages(spark, TINY, out).collect()}
    assert set(first.values()) == {"ran"} and set(second.values()) == {"skipped"}


def test_run_stages_repeats_what_was_stopped(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="job-")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # payments are written by then, examples are not
        m.setattr(jobs.writers, "write_examples", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.run_stages(spark, TINY, out)
    again = jobs.run_stages(spark, TINY, out).collect()
    assert {r.status for r in again} == {"ran"}
    assert os.path.isdir(f"{again[0].output}/examples")


def test_audit_counts_reconcile(spark):
    levels = audit.audit_level_counts(spark, SF).collect()
    assert sum(r.submissions for r in levels) == audit.audit_invoices(spark, SF).count()


def test_payments_are_generated_once(spark, monkeypatch):
    planted, plant = [], jobs.augment.inject_anomalies
    monkeypatch.setattr(jobs.augment, "inject_anomalies", lambda df, *args: (planted.append(df), plant(df, *args))[1])
    rows = jobs.generate_spend_dataset(spark, TINY, tempfile.mkdtemp(prefix="job-"))
    assert planted[0].inputFiles() and rows.where("anomaly_flag = 'NORMAL'").count() > 0  # read back, not computed again
