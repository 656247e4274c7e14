"""Spend-category classifier trained with Spark ML.

Features come from the example input text only: lower-cased word tokens and
word bigrams, hashed into a fixed-width vector (no vocabulary to collect on
the driver) and weighted by IDF.  A multinomial logistic regression is fitted
with distributed L-BFGS.  The fitted pipeline maps predictions back to the
category names seen in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.examples import decode_target


def training_rows(examples: DataFrame, split: str = "train") -> DataFrame:
    return (
        decode_target(examples.where(F.col("split") == split))
        .where(F.col("category").isNotNull())
        .select("example_id", "input", F.col("category").alias("label_text"))
    )


def fit_category_model(train: DataFrame, num_features: int = 1 << 16, seed: int = 42) -> PipelineModel:
    """Fit on (input, label_text) rows."""
    tokens = RegexTokenizer(inputCol="input", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    merge = SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=1)
    labels = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="error")
    lr = LogisticRegression(maxIter=60, regParam=1e-3, elasticNetParam=0.0, family="multinomial",
                            standardization=False)
    pipeline = Pipeline(stages=[tokens, bigrams, merge, tf, idf, labels, lr])
    model = pipeline.fit(train)
    names = model.stages[5].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=names)
    return PipelineModel(stages=[*model.stages, to_text])


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted category for each row; rows need example_id and input only."""
    scored = model.stages[0].transform(rows.select("example_id", "input"))
    for stage in model.stages[1:5]:
        scored = stage.transform(scored)
    for stage in model.stages[6:]:
        scored = stage.transform(scored)
    return scored.select("example_id", "predicted_category")
