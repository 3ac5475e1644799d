import random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from smogwatch.llm.boosting import STATISTICS, describe, fit_trees, sample_labels, statistics, with_quality

WORDS = ["river", "stone", "cloud", "lamp", "bread", "road", "table", "window"]


def made_up_rows(n, seed):
    """Made up for the test: bad texts are either shouted or repeat one word."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words, kind = draw.choices(WORDS, k=draw.randint(5, 60)), i % 4
        text = " ".join(words).upper() if kind == 0 else " ".join(words[:1] * 30) if kind == 1 else " ".join(words)
        rows.append((i, text, float(kind > 1)))
    return rows


def test_statistics_equal_plain_counts():
    texts = ["Ab  ab c!\nÉ 7", None, "", "\n\n", "x" * 3_000_000]
    found = [dict(zip(STATISTICS, row)) for row in describe(pa.array(texts))]
    size = len(texts[0].encode())
    expected = {"upper": 1 / size, "lower": 4 / size, "shout": 1 / size, "digit": 1 / size, "beyond_ascii": 2 / size,
                "distinct": 4 / 5, "repeats_last": 1 / 5, "commonest": 2 / 5, "word_bytes": size / 5}
    assert all(np.isclose(found[0][name], value) for name, value in expected.items())
    assert set(found[1].values()) == set(found[2].values()) == {0.0}
    assert found[3]["line"] == found[4]["lower"] == 1 and found[3]["distinct"] == 0


def test_learns_bad_texts_and_scores_as_spark_does(spark):
    known = spark.createDataFrame(made_up_rows(400, 1), "doc_id long, text string, label double")
    held_out = spark.createDataFrame(made_up_rows(200, 2), "doc_id long, text string, label double")
    model = fit_trees(known, trees=5, depth=3)
    scored = with_quality(held_out, model).collect()
    assert sum((r["quality_score"] >= 0.5) == (r["label"] == 1) for r in scored) >= 195
    features = array_to_vector(statistics(F.col("text"))).alias("features")
    trees = GBTClassifier(maxIter=5, maxDepth=3, maxBins=64, stepSize=0.3, seed=11).fit(known.select(features, "label").coalesce(1))
    by_spark = trees.transform(held_out.select("doc_id", features)).select("doc_id", vector_to_array("probability")[1])
    assert np.allclose([s for _, s in sorted(by_spark.collect())],
                       [s for _, s in sorted((r["doc_id"], r["quality_score"]) for r in scored)], atol=0.02)


def test_odd_rows(spark):
    model = fit_trees(spark.createDataFrame(made_up_rows(100, 3), "doc_id long, text string, label double"), trees=2)
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "y"), (1, "road " * 50_000, None)],
                                "doc_id long, text string, quality_score string")
    found = with_quality(odd, model).collect()
    assert len(found) == 3 and all(0 <= r["quality_score"] <= 1 for r in found)
    assert with_quality(odd.limit(0), model).collect() == []
    one_class = spark.createDataFrame([(1, "road", 1.0)], "doc_id long, text string, label double")
    assert fit_trees(one_class) is None and with_quality(odd, None).first()["quality_score"] == 0.5


def test_samples_known_labels(spark):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (4, 7), (None, 1)], "doc_id long, quality int")
    assert sorted(r["doc_id"] for r in sample_labels(labels).where("doc_id IS NOT NULL").collect()) == [1, 2]
    many = spark.range(5_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    assert 800 < sample_labels(many, max_rows=1_000).count() < 1_200
