"""Evaluation jobs over ``model_replies`` and ``labelled_examples``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import evaluate as ev
from spendlens.sources.tables import read_table


def replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.scored_replies(replies(spark, data_dir), read_table(spark, data_dir, "labelled_examples"))


def parse_model_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.parse_model_output(replies(spark, data_dir).select("reply_id", "reply_text")).drop("reply_text")


def exact_match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.exact_match_accuracy(scored(spark, data_dir))


def field_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.field_accuracy(scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(scored(spark, data_dir))


def risk_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(scored(spark, data_dir), truth="truth_risk", predicted="risk_assessment")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.class_metrics(ev.confusion_cells(scored(spark, data_dir)))


def risk_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.class_metrics(ev.confusion_cells(scored(spark, data_dir), "truth_risk", "risk_assessment"))


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.macro_metrics(ev.confusion_cells(scored(spark, data_dir)))


def class_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.class_leaderboard(ev.confusion_cells(scored(spark, data_dir)))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.compare_models(exact_match_accuracy(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.latency_percentiles(replies(spark, data_dir))


def batch_predict(spark: SparkSession, data_dir: str, model_factory) -> DataFrame:
    """Replies of a user's model to every example.  ``model_factory`` is called
    once in each task and returns a function from prompts to replies."""
    from spendlens.operators.inference import batch_predict as run

    return run(read_table(spark, data_dir, "labelled_examples"), model_factory)


def train_spend_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on the train split, save the model, predict every eval example."""
    from pyspark.ml import PipelineModel

    from spendlens.functions.tables import shared_dir
    from spendlens.operators import classifier

    examples = read_table(spark, data_dir, "labelled_examples")
    model = classifier.fit_category_model(classifier.training_rows(examples))
    path = model_dir or shared_dir(spark, "spend_classifier")
    model.write().save(f"{path}/model")
    loaded = PipelineModel.load(f"{path}/model")
    held_out = examples.where(examples.split == "eval").select("example_id", "input")
    return classifier.predict_categories(loaded, held_out)


def publish_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    examples, taxonomy = (read_table(spark, data_dir, name) for name in ("labelled_examples", "spend_taxonomy"))
    return ev.publish_classifications(examples, replies(spark, data_dir), taxonomy)
