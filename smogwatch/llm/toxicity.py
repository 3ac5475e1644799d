"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, a factorization machine learns a weight for each pair of terms
through short vectors, so two terms that are harmless alone can count together. Terms are hashed to
columns, of which the ones that tell most about the label are kept.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, RegexTokenizer, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.language import sample_per_label
from smogwatch.llm.storage import cut


def sample_labels(labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", max_rows: int = 4_000) -> DataFrame:
    """About ``max_rows`` labelled ids of each class; rows with other labels than 0 and 1 are left out."""
    known = labels.select(doc_id, F.col(label).cast("double").alias("label")).where("label IN (0, 1)").dropna()
    return sample_per_label(known, "label", F.col(doc_id), max_rows)


def fit_toxicity(texts: DataFrame, columns: int = 1 << 18, kept_columns: int = 400) -> PipelineModel | None:
    """Learn from rows of ``text`` and ``label`` (0 or 1), about as many of either.

    The rows should be a bounded sample, as ``sample_labels`` gives. None where a class is missing.
    """
    rows = cut(texts.select(F.coalesce("text", F.lit("")).alias("text"), "label"))
    if rows.select("label").distinct().count() < 2:
        return None
    select = UnivariateFeatureSelector(featuresCol="terms", labelCol="label", outputCol="features",
                                       selectionMode="numTopFeatures")
    select.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(kept_columns)
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+"),
        HashingTF(inputCol="words", outputCol="terms", numFeatures=columns, binary=True), select,
        FMClassifier(factorSize=4, maxIter=150, stepSize=0.05, regParam=1e-4, seed=7),
    ]).fit(rows)


def with_toxicity(docs: DataFrame, model: PipelineModel | None, text: str = "text", score: str = "toxicity") -> DataFrame:
    """All rows of ``docs`` with the likelihood, 0 to 1, that the whole text is toxic.

    NULL counts as empty. Without a model every score is 0. A column named ``score`` is replaced.
    """
    if model is None:
        return docs.withColumn(score, F.lit(0.0))
    row = F.struct(*[F.col(c) for c in docs.columns if c != score])
    scored = model.transform(docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), row.alias("row")))
    return scored.select("row.*", vector_to_array("probability")[1].alias(score))
