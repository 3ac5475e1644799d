"""Quality rules for single texts and for the hosts that they come from.

A host is judged by the share of its documents that break a rule. Shares of small hosts say
little, so each is shrunk towards the mean of all hosts by a beta prior whose two parameters
are estimated from the spread of the shares (method of moments). Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.storage import cut

_SPACE = r"[\x20\x09-\x0D]"
_WINDOW = 3


def _text_counts(docs: DataFrame, text: str) -> DataFrame:
    """Adds ``_words`` and the counts of words, characters, symbols and repeated lines."""
    body = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    lines = F.filter(F.split(body, "\n"), has_word)
    return (docs.withColumn("_words", F.filter(F.split(body, f"{_SPACE}+"), lambda w: w != ""))
            .withColumn("_lines", lines)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .drop("_lines"))


def _repeated_words(words: str) -> tuple[Column, Column, Column]:
    """How many words lie in three-word windows that occur twice or more in the text.

    In three steps, each on the column that the one before made: a 64-bit hash of each window,
    the sorted starts of those that occur again, and the words that these starts cover.
    """
    w = F.col(words)
    windows = F.when(F.size(w) >= _WINDOW, F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (_WINDOW - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)))).otherwise(F.array().cast("array<bigint>"))
    h = F.col("_windows")
    ordered = F.when(F.size(F.array_distinct(h)) < F.size(h), F.array_sort(
        F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))))
    s = F.col("_ordered")
    again = F.array_sort(F.transform(
        F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])), lambda x: x["at"]))
    return windows, ordered, again


def with_text_rules(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """``docs`` with counts of each whole text and ``base_failed``.

    A text fails with fewer than ``min_words`` words or with more than ``max_repeated`` percent of
    them in repeated three-word windows. A NULL text counts as empty. Existing columns with the
    names of the counts are replaced.
    """
    windows, ordered, again = _repeated_words("_words")
    starts = F.col("_again")
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-_WINDOW).alias("last")), lambda acc, at: F.struct(
        (acc["n"] + F.least(F.lit(_WINDOW), at - acc["last"])).alias("n"), at.alias("last")))["n"]
    counted = (_text_counts(docs, text).withColumn("_windows", windows).withColumn("_ordered", ordered)
               .withColumn("_again", again)
               .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
               .drop("_words", "_windows", "_ordered", "_again"))
    return counted.withColumn("base_failed", (F.col("n_words") < min_words)
                              | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")))


def host_failure_rates(verdicts: DataFrame, host: str, failed: str = "base_failed") -> DataFrame:
    """One row per host: ``n_docs``, ``n_failed`` and the shrunk ``failure_rate``.

    With shares p of mean m and variance v over the hosts, the prior's weight is m(1-m)/v - 1
    documents, at least one and at most a million where all hosts are alike.
    """
    hosts = verdicts.groupBy(host).agg(F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col(failed)).alias("n_failed"))
    share = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.coalesce(F.avg(share), F.lit(0.0)).alias("_mean"),
                      F.coalesce(F.var_pop(share), F.lit(0.0)).alias("_var"))
    weight = F.greatest(F.lit(1.0), F.least(
        F.lit(1e6), F.coalesce(F.try_divide(F.col("_mean") * (1 - F.col("_mean")), F.col("_var")) - 1, F.lit(1e6))))
    return (hosts.join(F.broadcast(prior))  # the prior is one row
            .withColumn("failure_rate", (F.col("n_failed") + weight * F.col("_mean")) / (F.col("n_docs") + weight))
            .drop("_mean", "_var"))


def with_quality_verdict(docs: DataFrame, host: str = "source", text: str = "text", max_host_rate: float = 0.5,
                         keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, the host, the counts of each text, the host's rate and ``kept``.

    A document is kept if its text breaks no rule and at most ``max_host_rate`` of its host's
    documents do, after shrinking. Documents without a host (NULL) are judged together as one.
    Counts are taken once and stored; only these short rows are grouped and joined by host.
    """
    counted = cut(with_text_rules(docs.select(*dict.fromkeys((*keep, host, text))), text).drop(text))
    rates = host_failure_rates(counted, host).select(F.col(host).alias("_host"), "failure_rate")
    return (counted.join(rates, F.col(host).eqNullSafe(F.col("_host"))).drop("_host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("failure_rate") <= max_host_rate)))
