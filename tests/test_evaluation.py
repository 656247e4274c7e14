"""Reply parsing and classifier metrics against plain-Python versions."""

import json
import re
from collections import Counter

from spendlens.operators import evaluate
from spendlens.plans import evaluation
from tests.conftest import ODD, SF

def half_up(x, places=4):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


DEFAULTS = {"category": "Uncategorized", "unspsc_code": "99999900", "risk_assessment": "HIGH"}


def expected_parse(text):
    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject(_):
        raise ValueError("not JSON")

    m = re.search(r"\{.*\}", text, re.S)
    obj = None
    if m:
        try:
            obj = json.loads(m.group(0), object_pairs_hook=no_repeats, parse_int=str, parse_float=str,
                             parse_constant=reject)
        except ValueError:
            obj = None
    if not isinstance(obj, dict):
        return (*DEFAULTS.values(), True, text)
    return (*[obj[k] if k in obj else d for k, d in DEFAULTS.items()], False, None)


# Replies below are made up for the test.
REPLIES = [
    '{"category": "Travel & Lodging", "unspsc_code": "90121500", "risk_assessment": "LOW"}',
    'Sure! ```json\n{"category": " travel & lodging", "unspsc_code": 90121500}\n``` hope this helps',
    '{"category": null, "unspsc_code": "1", "risk_assessment": "LOW"}',
    "{'category': 'Office Supplies'}",
    '{"category": "A", "category": "B"}',
    '{"category": "A"} {"category": "B"}',
    '{"category": "Office Supp',
    "",
    "I cannot classify this.",
    '{"alt": {"unspsc_code": 5}, "unspsc_code": 7, "category": "say \\\\"5\\\\" 6"}'.replace("\\\\", "\\"),
    '{"unspsc_code": 43211500.50, "category": -1.5e+3, "list": [1, 2.0, {"a": 3}], "risk_assessment": 12345678901234567890123456789012345678901234567890}',
    '{"category":"A"},"#end"] trailing }',
    '{1: 2}',
    '{"unspsc_code": 01}',
    '{"unspsc_code": 1.}',
    '{"unspsc_code": - 1}',
    '{"unspsc_code": 1 2}',
    '{"a": "' + "word 1, " * 20_000 + '", "unspsc_code": 8}',
]


def test_parse_examples(spark):
    df = spark.createDataFrame(list(enumerate(REPLIES)), "reply_id long, reply_text string")
    got = {r.reply_id: tuple(r)[2:] for r in evaluate.parse_model_output(df).collect()}
    for i, text in enumerate(REPLIES):
        assert got[i] == expected_parse(text), text


def test_parse_matches_plain_python_on_odd_replies(spark):
    rows = spark.read.parquet(f"{ODD}/model_replies.parquet").select("reply_id", "reply_text").collect()
    got = {r.reply_id: tuple(r)[1:] for r in evaluation.parse_model_output(spark, ODD).collect()}
    for r in rows:
        assert got[r.reply_id] == expected_parse(r.reply_text)


def test_confusion_matrix_is_complete(spark):
    m = evaluation.confusion_matrix(spark, SF).collect()
    per_model = Counter(r.model_name for r in m)
    labels = {}
    for r in m:
        labels.setdefault(r.model_name, set()).update([r.truth, r.predicted])
    for model, n in per_model.items():
        assert n == len(labels[model]) ** 2
    acc = {r.model_name: r.samples for r in evaluation.exact_match_accuracy(spark, SF).collect()}
    sums = Counter()
    for r in m:
        sums[r.model_name] += r["count"]
    assert dict(sums) == acc


def test_class_metrics_match_plain_python(spark):
    cells = evaluation.confusion_matrix(spark, SF).collect()
    got = {(r.model_name, r.label): (r.precision, r.recall, r.f1, r.support)
           for r in evaluation.per_class_metrics(spark, SF).collect()}
    models = {r.model_name for r in cells}
    for model in models:
        cm = [r for r in cells if r.model_name == model]
        for label in {r.truth for r in cm}:
            tp = sum(r["count"] for r in cm if r.truth == label and r.predicted == label)
            support = sum(r["count"] for r in cm if r.truth == label)
            pred = sum(r["count"] for r in cm if r.predicted == label)
            p = tp / pred if pred else 0.0
            rc = tp / support if support else 0.0
            f1 = 2 * p * rc / (p + rc) if p + rc else 0.0
            assert got[(model, label)] == (half_up(p), half_up(rc), half_up(f1), support)
    macro = {r.model_name: r for r in evaluation.macro_metrics(spark, SF).collect()}
    for model in models:
        labels = [k for k in got if k[0] == model]
        assert macro[model].labels == len(labels)


def test_latency_percentiles_within_rank_error(spark):
    rows = spark.read.parquet(f"{SF}/model_replies.parquet").select("model_name", "latency_ms").collect()
    out = {r.model_name: r for r in evaluation.latency_percentiles(spark, SF).collect()}
    for model, r in out.items():
        values = sorted(x.latency_ms for x in rows if x.model_name == model and x.latency_ms is not None)
        n = len(values)
        for q, v in ((0.5, r.p50_latency_ms), (0.95, r.p95_latency_ms)):
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
        assert r.replies == sum(1 for x in rows if x.model_name == model)


def test_classifier_reaches_quality_bar(spark):
    from pyspark.sql import functions as F

    from spendlens.operators.examples import decode_target

    pred = evaluation.train_spend_classifier(spark, SF)
    truth = decode_target(spark.read.parquet(f"{SF}/labelled_examples.parquet")).select("example_id", "category")
    acc = pred.join(truth, "example_id").agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double")))
    assert acc.collect()[0][0] >= 0.9


def test_approximate_reports_within_bounds(spark):
    import math

    from pyspark.sql import functions as F

    from spendlens.plans import detection

    tx = spark.read.parquet(f"{SF}/spend_transactions.parquet")
    exact = {r.department: r.n for r in tx.groupBy("department").agg(F.countDistinct("vendor_name").alias("n")).collect()}
    for r in detection.approx_vendor_count(spark, SF).collect():
        assert abs(r.vendors_approx - exact[r.department]) <= 0.05 * exact[r.department]
    rows = tx.select("category", "amount").collect()
    for r in detection.category_amount_quantiles(spark, SF).collect():
        values = sorted(x.amount for x in rows if x.category == r.category and x.amount is not None
                        and not math.isnan(x.amount))
        n = len(values)
        for q, v in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_scores_by_hand(spark):
    # made-up replies: model, predicted and true (category, code, risk), parse error, latency
    rows = [
        ("base-zero-shot", "A", "1", "LOW", "A", "1", "LOW", False, 10.0),
        ("base-zero-shot", "A", "2", "LOW", "A", "1", "HIGH", False, 20.0),
        ("base-zero-shot", "C", "9", "HIGH", "B ", "9", "HIGH", True, 31.0),
        ("tuned-adapter", "A", "1", "LOW", "A", "1", "LOW", False, 4.0),
        ("tuned-adapter", "A", "1", "LOW", "B ", "2", "LOW", False, 4.0),
        ("tuned-adapter", "B ", "2", "HIGH", "B ", "2", "HIGH", False, 4.0),
        ("tuned-adapter", "B ", "2", None, "B ", "2", "HIGH", False, 5.0),
    ]
    scored = spark.createDataFrame(
        rows, "model_name string, category string, unspsc_code string, risk_assessment string, truth_category string,"
        " truth_code string, truth_risk string, parse_error boolean, latency_ms double"
    )

    def got(df):
        return {tuple(r) for r in df.collect()}

    accuracy = evaluate.exact_match_accuracy(scored)
    assert got(accuracy) == {("base-zero-shot", 3, 1, 33.33, 20.33), ("tuned-adapter", 4, 3, 75.0, 4.25)}
    assert got(evaluate.compare_models(accuracy)) == {(33.33, 75.0, 41.67)}
    assert got(evaluate.field_accuracy(scored)) == {("base-zero-shot", 66.67, 66.67, 33.33), ("tuned-adapter", 75.0, 75.0, 0.0)}
    matrix = evaluate.confusion_matrix(scored)
    assert got(matrix.where("count > 0 AND model_name = 'tuned-adapter'").drop("model_name")) == {("A", "A", 1), ("B ", "A", 1), ("B ", "B ", 2)}
    assert got(evaluate.class_metrics(matrix)) == {
        ("base-zero-shot", "A", 1.0, 1.0, 1.0, 2), ("base-zero-shot", "B ", 0.0, 0.0, 0.0, 1), ("base-zero-shot", "C", 0.0, 0.0, 0.0, 0),
        ("tuned-adapter", "A", 0.5, 1.0, 0.6667, 1), ("tuned-adapter", "B ", 1.0, 0.6667, 0.8, 3),
    }
    assert got(evaluate.macro_metrics(matrix)) == {("base-zero-shot", 3, 0.3333, 0.3333, 0.3333), ("tuned-adapter", 2, 0.75, 0.8333, 0.7333)}
    assert [tuple(r) for r in evaluate.class_leaderboard(matrix).collect()] == [
        ("base-zero-shot", "A", 100.0, 100.0, 1.0, 2), ("base-zero-shot", "B", 0.0, 0.0, 0.0, 1),
        ("tuned-adapter", "B", 100.0, 66.7, 0.8, 3), ("tuned-adapter", "A", 50.0, 100.0, 0.6667, 1),
    ]
    risks = evaluate.class_metrics(evaluate.confusion_matrix(scored, "truth_risk", "risk_assessment"))
    assert ("base-zero-shot", "HIGH", 1.0, 0.5, 0.6667, 2) in got(risks)


def test_metrics_need_no_grid_of_labels(spark):
    """A hundred thousand invented labels, each predicted once as itself and once as the next one."""
    n = 100_000
    scored = spark.range(2 * n).selectExpr("'m' AS model_name", "string(id DIV 2) AS truth_category", f"string((id DIV 2 + id % 2) % {n}) AS category")
    metrics = evaluate.class_metrics(evaluate.confusion_cells(scored))
    assert metrics.distinct().groupBy("precision", "recall", "f1", "support").count().collect() == [(0.5, 0.5, 0.5, 2, n)]
    assert tuple(evaluate.macro_metrics(evaluate.confusion_cells(scored)).first()) == ("m", n, 0.5, 0.5, 0.5)
