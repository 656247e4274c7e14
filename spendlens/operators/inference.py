"""Batch model inference with user-supplied models.

Models run inside ``mapInPandas``: the factory is called once per task, so a
model is loaded once per partition rather than once per row, and rows reach
it in Arrow batches.  Parsing of replies happens afterwards in the JVM.
"""

from __future__ import annotations

import time
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import strip_ws
from spendlens.functions.workers import ship_package_by_value
from spendlens.operators.audit import audit_prompt
from spendlens.operators.evaluate import parse_model_output
from spendlens.operators.examples import inference_prompt

Generator = Callable[[list[str]], list[str]]


def _answers(model: Generator, prompts: list[str]) -> list[tuple[str | None, float, str | None]]:
    """Reply, milliseconds and error of every prompt.  A batch that fails, or
    whose replies do not match its prompts in number, is halved until the
    prompts that cause it stand alone."""
    began = time.perf_counter()
    try:
        replies = list(model(prompts))
        if len(replies) != len(prompts):
            raise ValueError(f"{len(replies)} replies to {len(prompts)} prompts")
    except Exception as error:
        if len(prompts) == 1:
            return [(None, (time.perf_counter() - began) * 1000.0, f"{type(error).__name__}: {error}")]
        half = len(prompts) // 2
        return _answers(model, prompts[:half]) + _answers(model, prompts[half:])
    each = (time.perf_counter() - began) * 1000.0 / len(prompts)
    return [(None if r is None else str(r), each, None) for r in replies]


def batch_predict(examples: DataFrame, model_factory: Callable[[], Generator], batch_size: int = 64) -> DataFrame:
    """Render each example's prompt, generate a reply in batches, parse it and
    record the latency (a call's time divided by its prompts).

    Examples with the same prompt share one reply.  A prompt that the model fails
    on has no reply and an ``error``, as has an example without a prompt."""
    ship_package_by_value()
    prompts = examples.select("example_id", inference_prompt(F.col("input")).alias("prompt"))
    digest = F.sha2("prompt", 256).alias("digest")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for frame in frames:
            for start in range(0, len(frame), batch_size):
                part = frame.iloc[start : start + batch_size]
                found = pd.DataFrame(_answers(model, part["prompt"].tolist()), columns=["reply_text", "latency_ms", "error"])
                yield found.assign(digest=part["digest"].tolist())[["digest", *found.columns]]

    asked = prompts.where("prompt IS NOT NULL").select("prompt").distinct().select(digest, "prompt")
    replies = asked.mapInPandas(run, "digest string, reply_text string, latency_ms double, error string")
    answered = prompts.select("example_id", digest).join(replies, "digest", "left").select(
        "example_id", "reply_text", "latency_ms", F.when(F.col("digest").isNull(), "no prompt").otherwise(F.col("error")).alias("error")
    )
    return parse_model_output(answered)


Summarizer = Callable[[list[str]], list[str | None]]


def explain_audits(audits: DataFrame, summarizer_factory: Callable[[], Summarizer] | None = None) -> DataFrame:
    """Put a summarizer's executive summary in place of each audit's explanation;
    ``explanation_source`` tells ``model`` from ``rules``.

    The rule-based explanation stays where there is no summarizer, where it
    fails or doesn't answer every prompt of a batch, and where a reply is blank.
    Scores and levels never change.
    """
    if summarizer_factory is None:
        return audits.withColumn("explanation_source", F.lit("rules"))
    ship_package_by_value()

    def replies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        try:
            model = summarizer_factory()
        except Exception:
            model = None
        for prompts in batches:
            try:
                found = list(model(prompts.tolist()))
            except Exception:
                found = []
            yield pd.Series(found if len(found) == len(prompts) else [None] * len(prompts), dtype="object")

    ask = F.pandas_udf(replies, "string")
    asked = audits.withColumn("_reply", ask(audit_prompt())).withColumn("_reply", F.nullif(strip_ws("_reply"), F.lit("")))
    return asked.withColumns({
        "explanation": F.coalesce("_reply", "explanation"),
        "explanation_source": F.when(F.col("_reply").isNotNull(), "model").otherwise("rules"),
    }).drop("_reply")
