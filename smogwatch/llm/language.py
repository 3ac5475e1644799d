"""Language identification by words first, then by ever shorter character n-grams.

Each word that was seen in labelled texts scores a language by its log frequency there. A word
that wasn't is scored by its longest character n-grams that were: those of four characters, or
else of three, two or one. A text's scores are summed over its words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.storage import cut
from smogwatch.sources.tables import broadcast_if_small

UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
_LONGEST = 4
_MAX_REMEMBERED = 400_000


def sample_per_label(labelled: DataFrame, label: str, key: Column, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of each label, or all where there are fewer, chosen by a hash of ``key``.

    The labels' sizes are broadcast if there are few labels, so that whole texts are not dealt out by label.
    """
    sizes = broadcast_if_small(cut(labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))))
    share = (F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 20)) / F.lit(1 << 20))
    return labelled.join(sizes, label).where(share * F.col("_rows") < max_rows).drop("_rows")


@dataclass
class LanguageModel:
    """Log frequencies by language of words and character n-grams; its size is bounded by ``fit_languages``."""

    languages: list[str]
    grams: dict[str, int]  # rows of ``frequencies``; words are marked "^word$", so that an n-gram can't equal one
    frequencies: np.ndarray
    rows: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self):
        return {**self.__dict__, "rows": {}, "scores": None}

    def word_scores(self, word: str) -> np.ndarray:
        marked = f"^{word}$"
        if marked in self.grams:
            return self.frequencies[self.grams[marked]]
        for n in range(_LONGEST, 0, -1):
            found = [self.grams[g] for i in range(len(word) - n + 1) if (g := word[i:i + n]) in self.grams]
            if found:
                return self.frequencies[found].mean(axis=0)
        return np.zeros(len(self.languages))

    def _row(self, word: str) -> int:
        row = self.rows.get(word)
        if row is None:
            row = self.rows[word] = len(self.rows) + 1
            # Superscripts and the like match the word pattern but hold no letter.
            self.scores[row] = self.word_scores(word) if any(map(str.isalpha, word)) else np.nan
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        totals, letters = np.zeros(len(self.languages)), False
        words = _WORD.findall((text or "").lower())
        for start in range(0, len(words), _MAX_REMEMBERED // 2):
            part = words[start:start + _MAX_REMEMBERED // 2]
            if self.scores is None or len(self.rows) + len(part) > _MAX_REMEMBERED:
                self.rows, self.scores = {}, np.zeros((_MAX_REMEMBERED + 1, len(self.languages)), "float32")
            found = self.scores[np.fromiter(map(self._row, part), "int32", len(part))]
            letters |= bool((~np.isnan(found[:, :1])).any())
            totals += np.nansum(found, axis=0, dtype="float64")
        if not letters or not self.languages:
            return UNDETERMINED, 0.0
        best = int(np.argmax(totals))
        return self.languages[best], float(1 / np.exp(totals - totals[best]).sum())


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 4_000,
                  max_grams: int = 60_000) -> LanguageModel:
    """Count words and n-grams in about ``max_texts`` labelled texts of each language.

    Up to ``max_grams`` words and as many n-grams of each length are kept for each language, the most
    frequent ones, so the model is small enough to broadcast. Of equally frequent ones all stay or none. Rows with a NULL text or language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sample = sample_per_label(rows, "lang", F.col("text"), max_texts)
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
             .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    words = cut(words)
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), F.least(F.lit(_LONGEST), F.length("word"))), lambda n: F.transform(
        F.sequence(F.lit(1), F.length("word") - n + 1), lambda i: F.substring(F.col("word"), i, n))))
    grams = words.select("lang", F.explode(pieces).alias("gram"), "n").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    both = (words.select("lang", F.concat(F.lit("^"), "word", F.lit("$")).alias("gram"), "n", F.lit(0).alias("size"))
            .unionByName(grams.withColumn("size", F.length("gram"))))
    both = cut(both)
    # Grams are chosen by how many are as frequent, so that only the distinct counts of a language are sorted.
    kind = Window.partitionBy("lang", "size")
    fitting = (both.groupBy("lang", "size", "n").agg(F.count(F.lit(1)).alias("grams"))
               .withColumn("total", F.sum(F.col("n") * F.col("grams")).over(kind))
               .withColumn("kept", F.sum("grams").over(kind.orderBy(F.desc("n"))))
               .where(F.col("kept") <= max_grams).select("lang", "size", "n", "total"))
    return _model(both.join(fitting, ["lang", "size", "n"]).toArrow(), max_grams)


def _model(top: pa.Table, max_grams: int) -> LanguageModel:
    """The model from ``lang``, ``size``, ``gram``, its count ``n`` and the ``total`` of the language's grams of this size."""
    grams, names = (top[c].combine_chunks().dictionary_encode() for c in ("gram", "lang"))
    languages = sorted(names.dictionary.to_pylist())
    column = np.array([languages.index(name) for name in names.dictionary.to_pylist()], "int64")[names.indices.to_numpy()]
    size, n, total, row = (x.to_numpy() for x in (top["size"], top["n"], top["total"], grams.indices))
    totals = np.ones((_LONGEST + 1, len(languages)))
    totals[size, column] = total
    frequencies = np.empty((len(grams.dictionary), len(languages)), dtype="float32")
    frequencies[row] = np.log(0.5 / (totals + max_grams))[size]  # of grams that a language lacks
    frequencies[row, column] = np.log(n / (total + max_grams))
    return LanguageModel(languages, {gram: i for i, gram in enumerate(grams.dictionary.to_pylist())}, frequencies)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang_pred",
                  score: str = "lang_score") -> DataFrame:
    """All rows of ``docs`` with the likeliest language of each whole text and its posterior share.

    A text that is NULL or has no letter gets ``und`` and 0. Equal scores give the language that
    comes first by name. Columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]  # one text at a time as a Python string
        return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    columns = [c for c in docs.columns if c not in (lang, score)]
    # Else a filter on the result would predict each text once more, in further Python workers.
    return (docs.withColumn("_language", predict.asNondeterministic()(F.col(text)))
            .select(*columns, F.col("_language.lang").alias(lang), F.col("_language.score").alias(score)))
