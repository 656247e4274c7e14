"""Labelled classification examples: target decoding, chat rendering, the
keyword rule classifiers and split statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.operators.ledger import INSTRUCTION

NL = "\n"

# Keyword rule sets, in match order: (any of these substrings, category, code, risk, confidence).
COARSE_RULES = (
    (("cloud", "subscription"), "IT Software & Cloud", "43230000", None, 0.72),
    (("flight", "hotel"), "Travel & Lodging", "90120000", None, 0.78),
    (("consulting", "audit"), "Professional Services", "84110000", None, 0.65),
    (("macbook", "monitors"), "Hardware & Equipment", "43210000", None, 0.81),
)
COARSE_FALLBACK = ("Uncategorized", "99999900", None, 0.45)

DETAILED_RULES = (
    (("cloud", "ec2", "subscription"), "IT Software & Cloud", "43232800", "LOW", 0.98),
    (("office chairs", "desks"), "Office Supplies", "56110000", "LOW", 0.96),
    (("flight", "hotel"), "Travel & Lodging", "90121500", "LOW", 0.97),
    (("audit", "legal", "tax"), "Professional Services", "84110000", "MEDIUM", 0.94),
    (("advertising", "google search"), "Marketing & Advertising", "82101800", "LOW", 0.95),
    (("macbook", "laptops"), "Hardware & Equipment", "43211500", "MEDIUM", 0.96),
)
DETAILED_FALLBACK = ("Uncategorized", "99999900", "HIGH", 0.92)

RULE_SETS = {"coarse": (COARSE_RULES, COARSE_FALLBACK), "detailed": (DETAILED_RULES, DETAILED_FALLBACK)}


def decode_target(df: DataFrame, col: str = "output") -> DataFrame:
    """Add category, unspsc_code and risk_assessment decoded from JSON text."""
    t = F.from_json(F.col(col), schemas.TARGET)
    return df.withColumn("_t", t).select(
        *df.columns,
        F.col("_t.category").alias("category"),
        F.col("_t.unspsc_code").alias("unspsc_code"),
        F.col("_t.risk_assessment").alias("risk_assessment"),
    )


def render_training_text(examples: DataFrame) -> DataFrame:
    text = F.concat(
        F.lit("<|user|>" + NL), F.col("instruction"), F.lit(NL + "Context: "), F.col("input"),
        F.lit("<|end|>" + NL + "<|assistant|>" + NL), F.col("output"), F.lit("<|end|>"),
    )
    return examples.select("example_id", text.alias("text"))


def inference_prompt(input_col: F.Column) -> F.Column:
    return F.concat(
        F.lit("<|user|>" + NL + INSTRUCTION + NL + "Context: "), input_col, F.lit("<|end|>" + NL + "<|assistant|>" + NL)
    )


def render_inference_prompt(examples: DataFrame) -> DataFrame:
    return examples.select("example_id", inference_prompt(F.col("input")).alias("prompt"))


def render_conversation(turns: DataFrame, add_generation_prompt: bool = True) -> DataFrame:
    """One chat text per conversation: system, user and assistant turns with
    role markers in turn order; other roles are skipped."""
    marked = F.when(
        F.col("role").isin("system", "user", "assistant"),
        F.concat(F.lit("<|"), F.col("role"), F.lit("|>" + NL), F.coalesce(F.col("text"), F.lit("")), F.lit("<|end|>" + NL)),
    )
    ending = "<|assistant|>" + NL if add_generation_prompt else "<|endoftext|>"
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", marked.alias("piece"))))
    return turns.groupBy("conv_id").agg(
        F.concat(F.array_join(F.transform(ordered, lambda x: x["piece"]), ""), F.lit(ending)).alias("text")
    )


def _classify(text: F.Column, rules, fallback) -> F.Column:
    cat, code, risk, conf = (F.lit(fallback[0]), F.lit(fallback[1]), F.lit(fallback[2]).cast("string"), F.lit(fallback[3]))
    for needles, c, k, r, p in reversed(rules):
        hit = None
        for n in needles:
            term = text.contains(n)
            hit = term if hit is None else hit | term
        cat, code = F.when(hit, F.lit(c)).otherwise(cat), F.when(hit, F.lit(k)).otherwise(code)
        risk, conf = F.when(hit, F.lit(r).cast("string")).otherwise(risk), F.when(hit, F.lit(p)).otherwise(conf)
    return F.struct(
        cat.alias("category"), code.alias("unspsc_code"), risk.alias("risk_assessment"), conf.cast("double").alias("confidence")
    )


def classified(lowered: Column, rule_set: str) -> Column:
    """What one rule set makes of lower-case text: category, code, risk and confidence."""
    return _classify(lowered, *RULE_SETS[rule_set])


def keyword_classify(examples: DataFrame, text_col: str = "input") -> DataFrame:
    """Two rows per example, one per rule set; the first matching rule wins."""
    lowered = F.lower(F.col(text_col))
    both = F.array(
        *[F.struct(F.lit(name).alias("rule_set"), _classify(lowered, *RULE_SETS[name]).alias("p")) for name in RULE_SETS]
    )
    return examples.select("example_id", F.explode(both).alias("_x")).select(
        "example_id", "_x.rule_set", "_x.p.category", "_x.p.unspsc_code", "_x.p.risk_assessment", "_x.p.confidence"
    )


def keyword_benchmark(examples: DataFrame) -> DataFrame:
    """Exact category-and-code accuracy of both rule sets over all examples."""
    targets = decode_target(examples)
    lowered = F.lower(F.col("input"))
    coarse = _classify(lowered, *RULE_SETS["coarse"])
    detailed = _classify(lowered, *RULE_SETS["detailed"])

    def hit(p):
        return (p["category"] == F.col("category")) & (p["unspsc_code"] == F.col("unspsc_code"))

    n = F.count(F.lit(1))
    base = F.round(F.try_divide(F.count_if(hit(coarse)) * F.lit(100.0), n), 2)
    tuned = F.round(F.try_divide(F.count_if(hit(detailed)) * F.lit(100.0), n), 2)
    out = targets.agg(n.alias("dataset_size"), base.alias("base_accuracy_pct"), tuned.alias("tuned_accuracy_pct"))
    return out.withColumn("gain_pct", F.round(F.col("tuned_accuracy_pct") - F.col("base_accuracy_pct"), 2))


def label_distribution(examples: DataFrame) -> DataFrame:
    t = decode_target(examples)
    return t.groupBy("split", "risk_assessment").agg(
        F.count(F.lit(1)).alias("examples"), F.count_distinct("category").alias("categories")
    )


def unseen_labels(examples: DataFrame, train: str = "train", held_out: str = "eval") -> DataFrame:
    """Categories present in the held-out split and absent from training."""
    t = decode_target(examples).where(F.col("category").isNotNull())
    ev = t.where(F.col("split") == held_out).select("category").distinct()
    tr = t.where(F.col("split") == train).select("category").distinct()
    return ev.join(tr, "category", "left_anti")


def split_leakage_check(examples: DataFrame) -> DataFrame:
    """Inputs present in both splits, with row counts and output agreement."""
    g = examples.groupBy("input").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "eval").alias("eval_rows"),
        (F.min("output") == F.max("output")).alias("same_output"),
    )
    return g.where((F.col("train_rows") > 0) & (F.col("eval_rows") > 0))
