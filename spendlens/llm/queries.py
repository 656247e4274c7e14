"""The corpus operations applied to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.tables import shared_dir
from spendlens.llm import contamination, language, packing, pages, personal, quality, repeats, secrets, simhash, warc


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out():
    """A quarter of the documents, by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = table(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out()))
    own = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return language.predict(own, model).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return quality.quality_verdicts(table(spark, data_dir, "documents"))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padded batch of every document."""
    return packing.pack(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: how many base spans of each kind,
    a digest of them, and all spans found."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal.find_spans(docs, personal.train(docs)).withColumn("listed", personal.listed("base"))
    counts = [
        F.size(F.filter(F.col("base")["kind"], F.lit(i).__eq__)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal.KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2("listed", 256).alias("base_sha256"), personal.listed("spans").alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the edits."""
    return contamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.main_text(table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC records, as they read back."""
    path = shared_dir(spark, "warc")
    warc.write_archive(table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier passage of 100 bytes or
    more, and a digest of what remains."""
    cut = repeats.without_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document: how many of the base kinds, a digest
    of these, and all spans found."""
    found = secrets.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    spans, kinds = F.col("secrets"), tuple(rule.kind for rule in secrets.BASE_RULES)
    counts = [F.size(F.filter(spans["kind"], F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.listed(spans, kinds), 256).alias("base_sha256"), secrets.listed(spans).alias("spans")
    )


def run_digests(found: DataFrame) -> DataFrame:
    """For documents with ``runs`` and ``collapsed``: how many runs there are, the
    one with most periods, the first of equal ones, and digests of both columns."""
    best = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda top, run: F.when(run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
