"""Classifier evaluation: parse raw replies, score them against the targets
of held-out examples, and derive confusion matrices and per-class metrics.

Replies and examples are joined once on ``example_id``.  Metrics per class come
from the pairs of labels that occur; only the confusion matrix itself lists all
pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import strip_ws, with_json
from spendlens.functions.tables import join_small
from spendlens.operators.examples import classified, decode_target

# Values a reply gets for absent keys, or for every field when it cannot be parsed.
REPLY_DEFAULTS = {"category": "Uncategorized", "unspsc_code": "99999900", "risk_assessment": "HIGH"}
NULL_LABEL = "(null)"


#: The text up to the next number outside strings, and this number, unless it is a key.
NUMBER = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)'
    r"(?![0-9.eE+-]|\s*+:)"
)
#: Marks text that was a number; no character that texts may exchange.
NUMBER_MARK = "\uffff"


def parse_model_output(replies: DataFrame, text_col: str = "reply_text") -> DataFrame:
    """Category, code and risk from the text between the first '{' and the
    last '}'.  The span must be exactly one JSON object without repeated keys.  Failures get the defaults, parse_error and
    the raw text.

    Numbers are quoted before parsing, so that they keep the form in which they are written."""
    span = F.regexp_replace(F.regexp_extract(F.col(text_col), r"(?s)\{.*\}", 0), NUMBER, f'$1"{NUMBER_MARK}$2"')
    reply = F.col("_reply")
    ok = F.coalesce(F.schema_of_variant(reply).startswith("OBJECT"), F.lit(False))
    fields = []
    for key, default in REPLY_DEFAULTS.items():
        raw = F.try_variant_get(reply, f"$.{key}", "variant")
        text = F.regexp_replace(F.try_variant_get(raw, "$", "string"), f'("?){NUMBER_MARK}([0-9.eE+-]+)\\1', "$2")
        fields.append(F.when(ok & raw.isNotNull(), text).otherwise(F.lit(default)).alias(key))
    return with_json(replies, span, "_reply").select(
        *replies.columns,
        *fields,
        (~ok).alias("parse_error"),
        F.when(~ok, F.col(text_col)).alias("raw_output"),
    )


def scored_replies(replies: DataFrame, examples: DataFrame, split: str = "eval") -> DataFrame:
    """Parsed replies to examples of ``split`` with their targets (repeats kept)."""
    targets = decode_target(examples.where(F.col("split") == split).select("example_id", "output")).select(
        "example_id",
        F.col("category").alias("truth_category"),
        F.col("unspsc_code").alias("truth_code"),
        F.col("risk_assessment").alias("truth_risk"),
    )
    parsed = parse_model_output(replies.select("reply_id", "example_id", "model_name", "reply_text", "latency_ms"))
    return parsed.join(targets, "example_id", "inner")


def _pct(hits: Column, n: Column) -> Column:
    return F.round(F.try_divide(hits * F.lit(100.0), n), 2)


def exact_match_accuracy(scored: DataFrame) -> DataFrame:
    correct = F.count_if((F.col("category") == F.col("truth_category")) & (F.col("unspsc_code") == F.col("truth_code")))
    n = F.count(F.lit(1))
    return scored.groupBy("model_name").agg(
        n.alias("samples"),
        correct.alias("correct"),
        _pct(correct, n).alias("accuracy_pct"),
        F.round(F.avg("latency_ms"), 2).alias("avg_latency_ms"),
    )


def field_accuracy(scored: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return scored.groupBy("model_name").agg(
        _pct(F.count_if(F.col("unspsc_code") == F.col("truth_code")), n).alias("code_accuracy_pct"),
        _pct(F.count_if(F.col("risk_assessment") == F.col("truth_risk")), n).alias("risk_accuracy_pct"),
        _pct(F.count_if(F.col("parse_error")), n).alias("parse_error_pct"),
    )


def confusion_cells(scored: DataFrame, truth: str = "truth_category", predicted: str = "category") -> DataFrame:
    """How often each model predicts which label for which true one, without the zeros."""
    return scored.select(
        "model_name",
        F.coalesce(F.col(truth), F.lit(NULL_LABEL)).alias("truth"),
        F.coalesce(F.col(predicted), F.lit(NULL_LABEL)).alias("predicted"),
    ).groupBy("model_name", "truth", "predicted").agg(F.count(F.lit(1)).alias("count"))


def confusion_matrix(scored: DataFrame, truth: str = "truth_category", predicted: str = "category") -> DataFrame:
    """Every (truth, predicted) cell over the per-model label set, zeros included."""
    cells = confusion_cells(scored, truth, predicted)
    labels = cells.groupBy("model_name").agg(
        F.array_distinct(F.concat(F.collect_set("truth"), F.collect_set("predicted"))).alias("_labels")
    )
    grid = labels.select("model_name", F.explode("_labels").alias("truth"), "_labels").select(
        "model_name", "truth", F.explode("_labels").alias("predicted")
    )
    return grid.join(cells, ["model_name", "truth", "predicted"], "left").select(
        "model_name", "truth", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def class_metrics(cells: DataFrame, rounded: bool = True) -> DataFrame:
    """Precision, recall, F1 and support per label from the cells of a confusion
    matrix; cells that are zero may be left out."""
    n, zero = F.col("count"), F.lit(0).cast("long")
    hit = F.when(F.col("truth") == F.col("predicted"), n).otherwise(zero)
    of_truth = F.struct(F.col("truth").alias("label"), n.alias("support"), hit.alias("tp"), zero.alias("predicted_count"))
    of_guess = F.struct(F.col("predicted").alias("label"), zero.alias("support"), zero.alias("tp"), n.alias("predicted_count"))
    m = cells.select("model_name", F.explode(F.array(of_truth, of_guess)).alias("c")).select("model_name", "c.*")
    m = m.groupBy("model_name", "label").agg(*[F.sum(c).alias(c) for c in ("support", "tp", "predicted_count")])
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted_count")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    m = m.withColumn("precision", p.cast("double")).withColumn("recall", r.cast("double"))
    f1 = F.coalesce(
        F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    m = m.withColumn("f1", f1.cast("double"))
    if rounded:
        m = m.select("model_name", "label", *[F.round(c, 4).alias(c) for c in ("precision", "recall", "f1")], "support")
    return m.select("model_name", "label", "precision", "recall", "f1", F.col("support").cast("long"))


def macro_metrics(cells: DataFrame) -> DataFrame:
    m = class_metrics(cells, rounded=False)
    return m.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("labels"),
        F.round(F.avg("precision"), 4).alias("macro_precision"),
        F.round(F.avg("recall"), 4).alias("macro_recall"),
        F.round(F.avg("f1"), 4).alias("macro_f1"),
    )


def class_leaderboard(cells: DataFrame) -> DataFrame:
    m = class_metrics(cells, rounded=False).where(F.col("support") > 0)
    return m.select(
        "model_name",
        strip_ws(F.col("label")).alias("category"),
        F.round(F.col("precision") * 100, 1).alias("precision_pct"),
        F.round(F.col("recall") * 100, 1).alias("recall_pct"),
        F.round("f1", 4).alias("f1"),
        "support",
    ).orderBy("model_name", F.col("f1").desc(), F.col("category").asc())


def compare_models(accuracy: DataFrame, base: str = "base-zero-shot", tuned: str = "tuned-adapter") -> DataFrame:
    out = accuracy.agg(
        F.max(F.when(F.col("model_name") == base, F.col("accuracy_pct"))).alias("base_accuracy_pct"),
        F.max(F.when(F.col("model_name") == tuned, F.col("accuracy_pct"))).alias("tuned_accuracy_pct"),
    )
    return out.withColumn("gain_pct", F.round(F.col("tuned_accuracy_pct") - F.col("base_accuracy_pct"), 2))


def latency_percentiles(replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return replies.groupBy("model_name").agg(F.count(F.lit(1)).alias("replies"), q.alias("_q")).select(
        "model_name", "replies", F.col("_q")[0].alias("p50_latency_ms"), F.col("_q")[1].alias("p95_latency_ms")
    )


def publish_classifications(
    examples: DataFrame, replies: DataFrame, taxonomy: DataFrame, models: tuple[str, ...] = ("tuned-adapter", "base-zero-shot")
) -> DataFrame:
    """One settled category, code and risk for every example: those of the latest
    usable reply of the first of ``models`` that has one, else of the keyword rules.

    A reply is usable if its category is one of the taxonomy's, in any case, and
    its code has eight digits and is not the one for uncategorized purchases."""
    known = taxonomy.groupBy(F.lower("spend_category").alias("_name")).agg(F.min("spend_category").alias("_category"))
    parsed = parse_model_output(replies.where(F.col("model_name").isin(*models))).where("NOT parse_error")
    parsed = parsed.where(F.col("unspsc_code").rlike(r"^[0-9]{8}\z") & (F.col("unspsc_code") != REPLY_DEFAULTS["unspsc_code"]))
    usable = join_small(parsed.withColumn("_name", F.lower(strip_ws("category"))), known, "_name", "inner")
    rank = -F.array_position(F.lit(list(models)), F.col("model_name"))
    answer = F.struct(F.col("_category").alias("category"), "unspsc_code", "risk_assessment", F.col("model_name").alias("source"))
    best = usable.groupBy("example_id").agg(F.max_by(answer, F.struct(rank, "created_at", "reply_id")).alias("answer"))
    words = classified(F.lower("input"), "detailed")
    rules = F.struct("_words.category", "_words.unspsc_code", "_words.risk_assessment", F.lit("keywords").alias("source"))
    settled = examples.select("example_id", words.alias("_words")).join(best, "example_id", "left")
    return settled.select("example_id", F.coalesce("answer", rules).alias("a")).select("example_id", "a.*")
