"""From raw documents to training batches.

Each stage takes the documents that the one before it kept, as a table written
to storage, and returns those that remain, with the same columns; the last one
returns the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.tables import shared_dir
from spendlens.llm import contamination, language, packing, personal, simhash
from spendlens.llm.common import saved
from spendlens.llm.queries import held_out, table


def numbered(docs: DataFrame) -> DataFrame:
    """Every row as ``row`` with a ``key`` of its own, since ids may be missing or
    repeated. Written, so that the keys stay the same."""
    return saved(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, with the one predicted from their text."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language.predict(rows, language.train(docs.where(~held_out()))).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.select(*[F.col("lang_pred" if c == "lang" else f"row.{c}").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or any
    if none has an id."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows.select("key", "row.text"), "key", shingle=4, max_bits=4)
    groups = saved(groups.join(rows.select("key", "row.doc_id"), "key").select("key", "component_id", "doc_id"))
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    copies = groups.join(first.select("first.key"), "key", "left_anti").select("key")
    return rows.join(copies, "key", "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = numbered(docs)
    found = contamination.contaminated(rows.select(F.col("key").alias("doc_id"), "row.text"), table(spark, sf_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind in place of each piece of personal data."""
    found = personal.find_spans(docs.select(F.struct("*").alias("row"), "text"), personal.train(docs))
    found = found.select("row", personal.redacted("text", "spans").alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("long")}
    return found.select(*[new.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The padded batch of every document."""
    return packing.pack(docs)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{shared_dir(spark, 'pipeline')}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
