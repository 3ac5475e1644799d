"""Text quality by gradient-boosted trees over statistics of each document.

The statistics are shares of kinds of characters, lengths, and how often words repeat; no word has a meaning here.
Trees are grown by Spark on histograms of a bounded sample of labelled texts. For scoring they are flattened into
arrays, through which all documents of a batch and all trees go down one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from smogwatch.llm.storage import cut
from smogwatch.llm.words import hash_words, text_bytes
from smogwatch.session import run_folder

_TEXTS = 256  # described at once
_BYTES = 1 << 20

# Kinds of characters by byte: each statistic is the share of a text's bytes that are of one kind.
_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:'\"()-",
    "shout": b"!?",
    "symbol": b"#*$%&|<>@^~=+_\\/[]{}`",
    "line": b"\n",
    "blank": b" \t\r\v\f",
    "beyond_ascii": bytes(range(128, 256)),
}
_OF_KIND = np.array([[byte in kind for kind in _KINDS.values()] for byte in range(256)], dtype="float64")
STATISTICS = [*_KINDS, "log_bytes", "log_words", "word_bytes", "line_words", "distinct", "repeats_last", "commonest"]


def _byte_counts(raw: np.ndarray) -> np.ndarray:
    return sum((np.bincount(raw[at:at + _BYTES], minlength=256) for at in range(0, len(raw), _BYTES)), np.zeros(256))


def describe(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; all are 0 for a text that is NULL or empty."""
    raw, starts = text_bytes(texts)
    words, firsts = hash_words(raw, starts)
    rows = np.zeros((len(texts), len(STATISTICS)))
    for i, (a, b, first, end) in enumerate(zip(starts, starts[1:], firsts, firsts[1:])):
        if a == b:
            continue
        counts, n = _byte_counts(raw[a:b]), end - first
        rows[i, :len(_KINDS)] = counts @ _OF_KIND / (b - a)
        rows[i, len(_KINDS):len(_KINDS) + 2] = np.log1p(b - a), np.log1p(n)
        if n:
            own = words[first:end]
            times = np.unique(own, return_counts=True)[1]
            rows[i, -5:] = ((b - a) / n, n / (counts[10] + 1), len(times) / n, (own[1:] == own[:-1]).sum() / n,
                            times.max() / n)
    return rows


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each text as a column."""
    rows = [row for at in range(0, len(texts), _TEXTS) for row in describe(texts.slice(at, _TEXTS))]
    ends = np.arange(len(rows) + 1, dtype="int32") * len(STATISTICS)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0), *rows]))


@dataclass
class FlatTrees:
    """Trees as arrays with a row for each tree and a column for each node; leaves lead to themselves."""

    statistic: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for each row of statistics."""
        tree, row = np.arange(len(self.value)), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(tree)), dtype="int64")
        for _ in range(self.depth):
            low = rows[row, self.statistic[tree, node]] <= self.threshold[tree, node]
            node = np.where(low, self.left[tree, node], self.right[tree, node])
        return 1 / (1 + np.exp(-2 * self.value[tree, node].sum(axis=1)))


def sample_labels(labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", max_rows: int = 20_000) -> DataFrame:
    """About ``max_rows`` labelled ids, or all where there are fewer; labels other than 0 and 1 are left out."""
    known = labels.select(doc_id, F.col(label).cast("double").alias("label")).where("label IN (0, 1)").dropna()
    share = F.pmod(F.xxhash64(doc_id, F.lit("quality")), F.lit(1 << 20)) / F.lit(1 << 20)
    return known.where(share * known.count() < max_rows).dropDuplicates([doc_id])


def fit_trees(texts: DataFrame, trees: int = 30, depth: int = 4) -> FlatTrees | None:
    """Learn from rows of ``text`` and ``label`` (0 or 1), a bounded sample as ``sample_labels`` gives.

    None where a class is missing.
    """
    rows = cut(texts.select(array_to_vector(statistics(F.col("text"))).alias("features"), "label"))
    if rows.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.3, seed=11).fit(rows)
    stored = run_folder(rows.sparkSession, "quality-trees")
    model.save(stored)  # Spark's stored form lists the nodes, from 0 in each tree
    nodes = rows.sparkSession.read.parquet(f"{stored}/data").select("treeID", "nodeData.*").toPandas()
    shape = (trees, int(nodes["id"].max()) + 1)
    flat = FlatTrees(np.zeros(shape, "int64"), np.full(shape, np.inf), np.tile(np.arange(shape[1]), (trees, 1)),
                     np.tile(np.arange(shape[1]), (trees, 1)), np.zeros(shape), depth)
    for node in nodes.itertuples():
        at = node.treeID, node.id
        flat.value[at] = node.prediction * model.treeWeights[node.treeID]
        if node.leftChild >= 0:
            flat.statistic[at], flat.threshold[at] = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
            flat.left[at], flat.right[at] = node.leftChild, node.rightChild
    return flat


def with_quality(docs: DataFrame, model: FlatTrees | None, text: str = "text", score: str = "quality_score") -> DataFrame:
    """All rows of ``docs`` with the likelihood, 0 to 1, that the whole text is of good quality.

    NULL counts as empty. Without a model every score is 0.5. A column named ``score`` is replaced.
    """
    if model is None:
        return docs.withColumn(score, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def likelihood(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(describe(texts.slice(at, _TEXTS))) for at in range(0, len(texts), _TEXTS)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return docs.withColumn(score, likelihood(F.col(text)))
