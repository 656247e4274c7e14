"""End-to-end jobs that write several outputs.

Each job writes under ``out_dir`` (default: a fresh folder under the
session's shared checkpoint folder) and returns its main result read back
from what it wrote.  Inputs used by more than one output are persisted once
for the job and released at the end.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.functions.columns import clean_amount, event_time
from spendlens.functions.rand import draw
from spendlens.functions.tables import shared_dir
from spendlens.operators import audit as audit_ops
from spendlens.operators import augment, detect, evaluate, examples, ledger, review, sampling
from spendlens.plans.detection import summary_of
from spendlens.sources import readers, writers
from spendlens.sources.tables import read_table, table_path


def spend_anomaly_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, csv_path: str | None = None
) -> DataFrame:
    """Read payments (Parquet, else headered CSV), label every row, write the
    spend summary document and all flagged rows as CSV; return the flagged rows."""
    root = out_dir or shared_dir(spark, "spend_anomaly_job")
    parquet_path = table_path(data_dir, "spend_transactions")
    raw = readers.read_transactions(spark, parquet_path, csv_path or parquet_path.removesuffix(".parquet") + ".csv")
    lab = detect.detect_anomalies(raw.drop("description")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        writers.write_report(summary_of(lab), f"{root}/spend_summary")
        writers.write_flagged(detect.flagged_transactions(lab), f"{root}/flagged")
    finally:
        lab.unpersist()
    return writers.read_flagged(spark, f"{root}/flagged")


def invoice_audit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit every submission; quarantine payloads that are not JSON objects
    (submission_id and raw text); write results as a Parquet table."""
    root = out_dir or shared_dir(spark, "invoice_audit_job")
    subs = read_table(spark, data_dir, "invoice_submissions")
    policy = audit_ops.DEFAULT_POLICY.with_tables(restricted=read_table(spark, data_dir, "restricted_vendors"))
    audit_ops.quarantine_payloads(subs).write.parquet(f"{root}/quarantine")
    audited = audit_ops.audit_invoices(audit_ops.normalize_invoices(subs, keep=("received_at",)), policy,
                                       keep=("received_at",))
    audited.drop("category").write.parquet(f"{root}/audits")
    return spark.read.parquet(f"{root}/audits")


def _report_arrays(frame: DataFrame, name: str) -> DataFrame:
    cols = [c for c in frame.columns if c != "model_name"]
    return frame.groupBy("model_name").agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(name))


def holdout_evaluation_job(
    spark: SparkSession, data_dir: str, model: str = "tuned-adapter", out_dir: str | None = None
) -> DataFrame:
    """Score one model's replies to held-out examples and write the nested
    evaluation report (metrics, per-class tables, both confusion matrices)."""
    root = out_dir or shared_dir(spark, "holdout_evaluation_job")
    replies = read_table(spark, data_dir, "model_replies").where(F.col("model_name") == model)
    scored = evaluate.scored_replies(replies, read_table(spark, data_dir, "labelled_examples"))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cat_m = evaluate.confusion_matrix(scored)
        risk_m = evaluate.confusion_matrix(scored, truth="truth_risk", predicted="risk_assessment")
        acc = evaluate.exact_match_accuracy(scored)
        fld = evaluate.field_accuracy(scored)
        macro = evaluate.macro_metrics(cat_m).select("model_name", F.col("macro_f1").alias("category_macro_f1"))
        rmacro = evaluate.macro_metrics(risk_m).select("model_name", F.col("macro_f1").alias("risk_macro_f1"))
        metrics = (
            acc.select(
                "model_name",
                F.col("samples").alias("evaluation_dataset_size"),
                F.col("accuracy_pct").alias("exact_match_pct"),
                "avg_latency_ms",
            )
            .join(fld.select("model_name", "code_accuracy_pct", "parse_error_pct"), "model_name")
            .join(macro, "model_name", "left")
            .join(rmacro, "model_name", "left")
            .select(
                "model_name", "evaluation_dataset_size", "exact_match_pct", "code_accuracy_pct", "parse_error_pct",
                "avg_latency_ms", "category_macro_f1", "risk_macro_f1",
            )
        )
        report = (
            metrics.join(_report_arrays(evaluate.class_metrics(cat_m), "category_metrics"), "model_name", "left")
            .join(_report_arrays(evaluate.class_metrics(risk_m), "risk_metrics"), "model_name", "left")
            .join(_report_arrays(cat_m, "category_confusion"), "model_name", "left")
            .join(_report_arrays(risk_m, "risk_confusion"), "model_name", "left")
        )
        writers.write_report(report, f"{root}/report")
    finally:
        scored.unpersist()
    schema = (
        "model_name string, evaluation_dataset_size bigint, exact_match_pct double, code_accuracy_pct double, "
        "parse_error_pct double, avg_latency_ms double, category_macro_f1 double, risk_macro_f1 double"
    )
    return spark.read.schema(schema).json(f"{root}/report")


def keyword_benchmark(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Score both keyword rule sets on all examples and write the result document."""
    root = out_dir or shared_dir(spark, "keyword_benchmark")
    result = examples.keyword_benchmark(read_table(spark, data_dir, "labelled_examples"))
    writers.write_report(result, f"{root}/benchmark", mode)
    schema = "dataset_size bigint, base_accuracy_pct double, tuned_accuracy_pct double, gain_pct double"
    return spark.read.schema(schema).json(f"{root}/benchmark")


def training_set(
    lines: DataFrame, max_train: int = 2000, max_eval: int = 300, high_risk_fraction: float = 0.15, seed: int = 42
) -> DataFrame:
    """Leak-free train and held-out example sets with real and synthesized
    HIGH-risk examples, shuffled within each split."""
    split = sampling.group_holdout_split(lines, seed).where(F.col("amount_clean").isNotNull())
    parts = []
    for name, cap in (("train", max_train), ("eval", max_eval)):
        rows = split.where(F.col("split") == name)
        high = sampling.floor_fraction(cap, high_risk_fraction)
        real = sampling.stratified_sample(rows, cap - high, seed + (0 if name == "train" else 1))
        real_ex = ledger.build_examples(real).select(
            F.lit(name).alias("split"), F.lit("real").alias("source"), "ledger_row", "instruction", "input", "output"
        )
        injected = augment.inject_high_risk(rows, high, seed + (0 if name == "train" else 1)).select(
            F.lit(name).alias("split"), F.lit("injected").alias("source"), "ledger_row", "instruction", "input",
            "output",
        )
        parts.append(real_ex.unionByName(injected))
    both = parts[0].unionByName(parts[1])
    return both.withColumn("_order", draw(seed, "shuffle", "split", "source", "ledger_row", "input")).orderBy(
        "split", "_order"
    ).drop("_order")


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_train: int = 2000,
    max_eval: int = 300,
    high_risk_fraction: float = 0.15,
    seed: int = 42,
) -> DataFrame:
    """Write the train and held-out sets as JSON Lines (one folder per split)
    and the categories seen only in held-out; return the examples."""
    root = out_dir or shared_dir(spark, "build_training_set")
    lines = ledger.labelled_lines(read_table(spark, data_dir, "ledger_lines"), read_table(spark, data_dir, "spend_taxonomy"))
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = training_set(lines, max_train, max_eval, high_risk_fraction, seed)
        out.write.partitionBy("split").json(f"{root}/examples")
    finally:
        lines.unpersist()
    back = spark.read.schema(
        "source string, ledger_row bigint, instruction string, input string, output string, split string"
    ).json(f"{root}/examples")
    examples.unseen_labels(back).write.json(f"{root}/unseen_categories")
    return back.select("split", "source", "ledger_row", "instruction", "input", "output")


def ingest_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated payments partitioned by payment date; rows with an
    unreadable time go to quarantine with a reason.  Reruns overwrite."""
    root = out_dir or shared_dir(spark, "ingest_transactions")
    raw = readers.read_transactions(spark, table_path(data_dir, "spend_transactions"), None)
    t = event_time(F.col("timestamp"))
    parsed = raw.withColumn("_t", t)
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("timestamp is null"))
        .when(F.trim(F.col("timestamp")) == "", F.lit("timestamp is empty"))
        .otherwise(F.lit("timestamp is not a readable yyyy-M-d H:m:s time"))
    )
    parsed.where(F.col("_t").isNull()).distinct().drop("_t").withColumn("reason", reason).write.mode("overwrite").parquet(
        f"{root}/quarantine"
    )
    # Rows are shuffled once, by date and a hash, which also brings repeated rows together.
    # A day is dealt to several tasks, more on a larger cluster, and no task writes files for all days.
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 30)
    dated = parsed.where(F.col("_t").isNotNull()).withColumns(
        {"payment_date": F.to_date("_t"), "_part": F.pmod(F.xxhash64("transaction_id"), F.lit(parts))}
    )
    typed = dated.repartition("payment_date", "_part").distinct().select(
        *[F.col("_t").alias("timestamp") if c == "timestamp" else (clean_amount("amount").alias("amount") if c == "amount" else F.col(c))
          for c in schemas.TRANSACTION_COLUMNS],
        "payment_date",
    )
    (
        typed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("payment_date")
        .parquet(f"{root}/transactions")
    )
    return spark.read.parquet(f"{root}/transactions").select(*schemas.TRANSACTION_COLUMNS)


def consolidate_vendors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every spelling of a payee with the key it is matched by, and
    return the supplier master built from that table."""
    path = f"{out_dir or shared_dir(spark, 'consolidate_vendors')}/spellings"
    names = ("spend_transactions", "ledger_lines", "invoice_submissions")
    review.supplier_spellings(*[read_table(spark, data_dir, name) for name in names]).write.parquet(path)
    return review.consolidate_vendors(spark.read.parquet(path))


def screen_payees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every spelling of a payee with its letters, and return those that
    hold the name of a restricted vendor, respelled or not."""
    path = f"{out_dir or shared_dir(spark, 'screen_payees')}/spellings"
    names = ("spend_transactions", "ledger_lines", "invoice_submissions")
    spellings = review.supplier_spellings(*[read_table(spark, data_dir, name) for name in names]).drop("match_key")
    review.with_letters(spellings, "spelling").write.parquet(path)
    return review.screen_payees(spark.read.parquet(path), read_table(spark, data_dir, "restricted_vendors"))


def _vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "spend_transactions")
        .where(F.col("vendor_name").isNotNull() & F.col("category").isNotNull())
        .select("category", "vendor_name")
        .distinct()
    )


def generate_examples(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Generated examples: as many as ``labelled_examples`` holds unless ``n``
    is given, with vendors of the matching category taken from the payments."""
    n = read_table(spark, data_dir, "labelled_examples").count() if n is None else n
    return augment.generate_examples(spark, n, _vendors(spark, data_dir), seed)


def generate_spend_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42, mode: str = "errorifexists"
) -> DataFrame:
    """Generate payments (as many as the payment table holds), plant anomalies,
    write CSV and Parquet copies, and write generated examples split 85/15."""
    root = out_dir or shared_dir(spark, "generate_spend_dataset")
    measured = read_table(spark, data_dir, "spend_transactions")
    generated = augment.generate_transactions(
        spark, measured.count(), _vendors(spark, data_dir), augment.category_profile(measured),
        measured.where("employee_id IS NOT NULL AND department IS NOT NULL"), seed=seed,
    )
    # written once, as planting anomalies reads the payments several times
    path = f"{shared_dir(spark, 'generated_payments')}/payments"
    generated.write.parquet(path)
    payments = augment.inject_anomalies(spark.read.parquet(path), seed)
    writers.write_transactions(payments, f"{root}/spend_transactions_csv", f"{root}/spend_transactions_parquet", mode)
    ex = generate_examples(spark, data_dir, seed=seed)
    split = sampling.holdout_split(ex, seed).withColumnRenamed("assigned_split", "split")
    writers.write_examples(split, f"{root}/examples", mode)
    return spark.read.parquet(f"{root}/spend_transactions_parquet")


def run_stages(spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False) -> DataFrame:
    """Generation, detection and evaluation in order.

    Each run of a stage writes to a folder of its own, which is entered in the
    ``finished`` table when all is written.  A stage with an entry is skipped
    unless ``force``; one that was stopped halfway has none and runs again.
    """
    root = out_dir or shared_dir(spark, "run_stages")
    log = f"{root}/finished"
    outputs = {}
    if readers.path_exists(spark, f"{log}/_SUCCESS"):
        entries = spark.read.schema("stage string, output string, at timestamp").json(log)
        outputs = dict(entries.groupBy("stage").agg(F.max_by("output", "at")).collect())
    stages = {
        "generate": lambda out: generate_spend_dataset(spark, data_dir, out),
        "detect": lambda out: _detect_generated(spark, outputs["generate"], out),
        "evaluate": lambda out: keyword_benchmark(spark, data_dir, out),
    }
    status = []
    for place, (stage, work) in enumerate(stages.items(), 1):
        ran = force or stage not in outputs
        if ran:
            out = f"{root}/{stage}-{uuid.uuid4().hex[:12]}"
            work(out)
            entry = spark.range(1).select(F.lit(stage).alias("stage"), F.lit(out).alias("output"), F.current_timestamp().alias("at"))
            entry.write.mode("append").json(log)
            outputs[stage] = out
        status.append((place, stage, "ran" if ran else "skipped", outputs[stage]))
    return spark.createDataFrame(status, "stage_no int, stage string, status string, output string")


def _detect_generated(spark: SparkSession, gen: str, out: str) -> None:
    raw = readers.read_transactions(spark, f"{gen}/spend_transactions_parquet", f"{gen}/spend_transactions_csv")
    lab = detect.detect_anomalies(raw.drop("description")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        writers.write_report(summary_of(lab), f"{out}/spend_summary")
        writers.write_flagged(detect.flagged_transactions(lab), f"{out}/flagged")
    finally:
        lab.unpersist()
