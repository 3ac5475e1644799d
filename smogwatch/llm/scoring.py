"""Log probabilities of texts under a backoff automaton of n-grams that the corpus itself gives.

Each word of the training texts is a state, whose arcs are the words that follow it at least ``min_pair``
times; an arc weighs the discounted share of that pair plus what it gets by falling back. Any other word is
reached by the failure arc to the empty state, which costs the state's left-over weight, and from there by
the word's own smoothed frequency. The weights of a state sum to one. One pass over a text carries the state
from word to word and adds up the weights.

States and arcs are tables that grow with the corpus. The most frequent ones, of a fixed number, are sent to
all tasks; a text lists the others that it meets, and a join with the tables gives their weights. A bit table
of fixed size spares most pairs without an arc that join: the fuller it gets, the more of them take part in vain.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.storage import cut
from smogwatch.llm.words import hash_words, text_bytes

_END = np.uint64(0xE17DE17DE17DE17D)
_ADD = 0.1  # added to each word's count, and to that of unseen words together
_DISCOUNT = 0.7
_FILTER_BITS = 26
_SCORED = 512  # texts scored at once


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where texts start, with the end."""
    hashes, starts = hash_words(*text_bytes(texts))
    return np.insert(hashes, starts[1:], _END), starts + np.arange(len(starts))


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted ``keys``, -1 where missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _pair_keys(hashes: np.ndarray) -> np.ndarray:
    """One key for each word and the next: the first one's hash and the second's, turned by one bit."""
    second = hashes[1:]
    return hashes[:-1] ^ (second << np.uint64(1) | second >> np.uint64(63))


def _pair_key(first: str, second: str) -> Column:
    """``_pair_keys`` for columns."""
    return F.col(first).bitwiseXOR(F.shiftleft(second, 1).bitwiseOR(F.shiftrightunsigned(second, 63)))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(key, n)`` of each word and the end, counted before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(_tokens(batch["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view("int64")), pa.array(n)], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _pair_counts(texts: DataFrame) -> DataFrame:
    """``(a, b, n)``: how often word ``b``, or the end, follows word ``a``, counted before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, place = np.unique(_tokens(batch["text"])[0], return_inverse=True)
            pairs = (place[:-1] * len(words) + place[1:])[words[place[:-1]] != _END]
            found, n = np.unique(pairs, return_counts=True)
            a, b = (words[found // len(words)], words[found % len(words)]) if len(words) else (words, words)
            yield pa.RecordBatch.from_arrays([pa.array(a.view("int64")), pa.array(b.view("int64")), pa.array(n)], ["a", "b", "n"])

    return texts.select("text").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _most_frequent(rows: DataFrame, size: int) -> dict[str, np.ndarray]:
    """Columns, sorted by ``key``, of all rows from the smallest count ``n`` that gives at most ``size``."""
    seen, least = 0, 1
    for n, same in rows.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        seen += same
        if seen > size:
            least = n + 1
            break
    found = rows.where(F.col("n") >= least).toArrow()
    columns = {name: found[name].to_numpy() for name in found.column_names}
    columns["key"] = columns["key"].view("uint64")
    order = np.argsort(columns["key"])
    return {name: values[order] for name, values in columns.items()}


class Automaton(NamedTuple):
    """The most frequent states and arcs: keys, and logarithms of weights; and the bits of all arcs."""

    words: np.ndarray
    log_word: np.ndarray
    log_fail: np.ndarray
    arcs: np.ndarray
    gain: np.ndarray  # what the arc weighs above falling back
    bits: np.ndarray

    def score(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each text: its known words, their log frequencies and the log weights of its path beyond these.

        Then the keys of states and arcs to look up elsewhere, and where each text's keys start, with the end.
        The state after a word is that word whatever came before it, so all steps are looked up at once.
        """
        state = _find(self.words, hashes)
        known = state >= 0
        weigh = lambda at, weights: np.where(at >= 0, weights[at], 0.0) if len(weights) else np.zeros(len(at))
        alone, path = weigh(state, self.log_word), weigh(state, self.log_fail)
        pairs = np.concatenate([np.zeros(1, "uint64"), _pair_keys(hashes)])  # each word with the one before
        cell = pairs >> np.uint64(64 - _FILTER_BITS)
        possible = (self.bits[(cell >> np.uint64(6)).astype("int64")] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)
        possible[starts[:-1]] = False
        met = np.flatnonzero(possible)
        arc = _find(self.arcs, pairs[met])
        path[met] += weigh(arc, self.gain)
        possible[met[arc >= 0]] = False
        wanted = np.stack([~known, possible], axis=1).ravel()
        ends = np.concatenate([[0], np.cumsum(wanted)])[2 * starts]
        sums = [np.add.reduceat(x, starts[:-1]) for x in (known.astype("int64"), alone, path)]
        return (*sums, np.stack([hashes, pairs], axis=1).ravel()[wanted], ends)


class LanguageModel(NamedTuple):
    """All weights as a table, the number of training tokens, an unseen word's log frequency, and the automaton.

    A row of ``weights`` is a state (``known`` 1; ``alone``: its log frequency above an unseen word's; ``path``: the
    log weight of its failure arc) or an arc (``path``: its log weight above falling back).
    """

    weights: DataFrame
    tokens: int
    log_unseen: float
    automaton: Automaton


def _filter(arcs: DataFrame) -> np.ndarray:
    """A table of 2^26 bits with one set for each arc."""
    cell = F.shiftrightunsigned("key", 64 - _FILTER_BITS)
    bit = F.expr("shiftleft(1L, CAST(cell & 63 AS INT))")
    found = (arcs.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("bits")).toArrow())  # at most 2^20 rows
    bits = np.zeros(1 << (_FILTER_BITS - 6), "uint64")
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view("uint64")
    return bits


def fit_language_model(texts: DataFrame, min_pair: int = 3, sent_states: int = 16_384, sent_arcs: int = 1_000_000) -> LanguageModel:
    """Count all words and pairs of words of the column ``text``.

    ``sent_states`` and ``sent_arcs`` bound what is sent to all tasks; results don't depend on them.
    """
    counts = cut(_word_counts(texts))
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total = tokens + _ADD * (types + 1)
    pairs = cut(_pair_counts(texts).where(F.col("n") >= min_pair))
    shares = pairs.groupBy(F.col("a").alias("key")).agg(F.sum(F.col("n") - _DISCOUNT).alias("shared"))
    fail = 1 - F.coalesce("shared", F.lit(0.0)) / F.col("n")
    states = cut(counts.join(shares, "key", "left").select("key", "n", fail.alias("fail")))
    of = lambda name: states.select(F.col("key").alias(name), F.col("n").alias(f"{name}_n"), F.col("fail").alias(f"{name}_fail"))
    share, back = (F.col("n") - _DISCOUNT) / F.col("a_n"), F.col("a_fail") * (F.col("b_n") + _ADD) / total
    arcs = cut(pairs.join(of("a"), "a").join(of("b"), "b")
               .select(_pair_key("a", "b").alias("key"), "n", F.log10(1 + share / back).alias("gain")))

    log_unseen = float(np.log10(_ADD / total))
    above = F.log10((F.col("n") + _ADD) / _ADD)
    weights = (states.select("key", F.lit(1).alias("known"), above.alias("alone"), F.log10("fail").alias("path"))
               .unionByName(arcs.select("key", F.lit(0).alias("known"), F.lit(0.0).alias("alone"), F.col("gain").alias("path"))))
    words, frequent = _most_frequent(states, sent_states), _most_frequent(arcs, sent_arcs)
    automaton = Automaton(words["key"], np.log10((words["n"] + _ADD) / total), np.log10(words["fail"]),
                          frequent["key"], frequent["gain"], _filter(arcs))
    return LanguageModel(weights, tokens, log_unseen, automaton)


def with_log_probability(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and, of the whole column ``text``, these.

    ``n_tokens`` (words and one end), ``n_known`` (those that training texts had), ``base_score`` (the sum of
    the words' own log10 frequencies) and ``score`` (log10 probability by the automaton). NULL counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.automaton)
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    kind = f"row {rows.schema['row'].dataType.simpleString()}, at long, n_tokens long, known long, alone double, path double, other array<long>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 33
        for batch in (whole.slice(first, _SCORED) for whole in batches for first in range(0, whole.num_rows, _SCORED)):
            hashes, starts = _tokens(batch["text"])
            known, alone, path, other, ends = shared.value.score(hashes, starts)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(np.arange(at, at + batch.num_rows)), pa.array(np.diff(starts)), pa.array(known),
                 pa.array(alone), pa.array(path),
                 pa.ListArray.from_arrays(pa.array(ends.astype("int32")), pa.array(other.view("int64")))],
                ["row", "at", "n_tokens", "known", "alone", "path", "other"])
            at += batch.num_rows

    scored = cut(rows.mapInArrow(score, kind))
    others = (scored.select("at", F.explode("other").alias("key")).join(model.weights, "key").groupBy("at")
              .agg(F.sum("known").alias("more_known"), F.sum("alone").alias("more_alone"), F.sum("path").alias("more_path")))
    more = lambda name: F.coalesce(f"more_{name}", F.lit(0))
    base = F.col("alone") + (F.col("n_tokens") - F.col("known")) * model.log_unseen + more("alone")
    return scored.drop("other").join(others, "at", "left").select(
        "row.*", "n_tokens", (F.col("known") + more("known")).alias("n_known"), base.alias("base_score"),
        (base + F.col("path") + more("path")).alias("score"))
