"""Ranked lexical search: each query's highest-scoring documents, found exactly through ball trees.

A document is a sparse vector of what each term adds to a score, and its score is the inner product with the
query's term counts. Each task groups its documents into a tree of balls. A ball's centre and radius bound the
scores inside it, so subtrees that can't reach a query's best documents so far are skipped, best ball first.
Bounds are rounded up; documents in the balls that remain are scored in whole numbers.

Queries are taken in blocks, each against all documents. Only terms of a block's queries enter the vectors.
"""

from __future__ import annotations

import heapq
import math
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.storage import cut
from smogwatch.llm.words import hash_words, list_array, text_bytes

LENGTH_SHARE = 75  # percent of the length penalty that grows with a document's length
_SCALE = 1_000_000_000
_LEAF = 64
_TEXTS = 512  # split into terms at once
_MAX_ENTRIES = 2_000_000  # of one tree
_NO_ID = np.iinfo("int64").max

# Terms are runs of letters, digits and all characters beyond ASCII; other bytes count as blanks.
_AS_TERM = np.arange(256, dtype="uint8")
_AS_TERM[[b for b in range(128) if not chr(b).isalnum()]] = 32


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and where each text's terms start among them, with the end."""
    raw, starts = text_bytes(texts)
    return hash_words(_AS_TERM[raw], starts)


def _known_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``id``, ``length`` (all terms of the text) and the places in ``terms`` of those found, with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                hashes, starts = term_hashes(part["text"])
                place = np.searchsorted(known, hashes) % len(known)
                found = np.flatnonzero(known[place] == hashes)
                text = np.searchsorted(starts, found, side="right") - 1
                entries, counts = np.unique(text * len(known) + place[found], return_counts=True)
                cuts = np.searchsorted(entries // len(known), np.arange(1, part.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(np.diff(starts), pa.int64()),
                     list_array(np.split(entries % len(known), cuts), pa.int64()),
                     list_array(np.split(counts, cuts), pa.int64())], ["id", "length", "terms", "counts"])

    return docs.mapInArrow(count, "id long, length long, terms array<long>, counts array<long>")


class BallTree:
    """Rows of sparse whole numbers, grouped so that rows far from a query can be skipped together."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self.begins, self.sizes, self.terms, self.values = np.cumsum(sizes) - sizes, sizes, terms, values
        self.centres, self.radii, self.children, self.leaves = [], [], {}, {}
        self._add(np.arange(len(sizes)), n_terms)
        self.centres, self.radii = np.stack(self.centres), np.array(self.radii)

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms and values of ``rows``, one after another, and where each row starts."""
        sizes = self.sizes[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(self.begins[rows] - starts, sizes) + np.arange(sizes.sum())
        return self.terms[at], self.values[at], starts

    def _add(self, rows: np.ndarray, n_terms: int) -> int:
        node = len(self.radii)
        terms, values, starts = self._entries(rows)
        centre = (np.bincount(terms, values, n_terms) / len(rows)).astype("float32")
        dense = centre.astype("float64")
        squares = np.add.reduceat(values.astype("float64") ** 2, starts)
        apart = squares - 2 * np.add.reduceat(values * dense[terms], starts) + dense @ dense
        slack = 1e-12 * (squares.max() + dense @ dense)  # of the subtraction's rounding
        self.centres.append(centre)
        self.radii.append(math.sqrt(max(apart.max(), 0.0) + slack))
        if len(rows) <= _LEAF:
            self.leaves[node] = rows, terms, values, starts
            return node
        far = int(np.argmax(apart))
        axis = -dense
        axis[self._entries(rows[far:far + 1])[0]] += self._entries(rows[far:far + 1])[1]
        order = np.argsort(np.add.reduceat(values * axis[terms], starts), kind="stable")
        half = len(rows) // 2
        self.children[node] = self._add(rows[order[:half]], n_terms), self._add(rows[order[half:]], n_terms)
        return node

    def search(self, terms: np.ndarray, counts: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray],
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids) with this tree's rows considered: the ``k`` highest above 0, then smallest ids."""
        bounds = self.centres[:, terms].astype("float64") @ counts + math.sqrt(float(counts @ counts)) * self.radii
        bounds = bounds * (1 + 1e-9) + 1
        query = np.zeros(self.centres.shape[1], "int64")
        query[terms] = counts
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= (best[0][-1] if len(best[0]) == k else 1):
            _, node = heapq.heappop(queue)
            if node in self.children:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            rows, found, values, starts = self.leaves[node]
            scores = np.add.reduceat(values * query[found], starts)
            hits = np.flatnonzero(scores >= (best[0][-1] if len(best[0]) == k else 1))
            if len(hits):
                scores, among = np.concatenate([best[0], scores[hits]]), np.concatenate([best[1], ids[rows[hits]]])
                first = np.lexsort((among, -scores))[:k]
                best = scores[first], among[first]
        return best


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in pieces that hold a bounded number of terms."""
    ends = np.cumsum(batch["terms"].value_lengths().to_numpy())
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + _MAX_ENTRIES, side="right")))
        yield batch.slice(at, end - at)
        at = end


def _best_of_tasks(found: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, texts: int,
                   all_terms: int, k: int) -> DataFrame:
    """``(query, id, score)``: the best documents of each task for each query."""
    shared = found.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        best = [(np.empty(0, "int64"), np.empty(0, "int64"))] * len(asked)
        for batch in batches:
            for part in _pieces(batch):
                sizes = part["terms"].value_lengths().to_numpy().astype("int64")
                terms, counts = (part[c].flatten().to_numpy() for c in ("terms", "counts"))
                penalty = 100 - LENGTH_SHARE + LENGTH_SHARE * part["length"].to_numpy() * texts // all_terms
                values = weight[terms] * (_SCALE * counts // (1000 * counts + 8 * np.repeat(penalty, sizes)))
                tree = BallTree(sizes, terms, values, len(weight))
                ids = part["id"].fill_null(_NO_ID).to_numpy()
                best = [tree.search(*query, ids, old, k) if len(query[0]) else old for query, old in zip(asked, best)]
        ids = np.concatenate([ids for _, ids in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(ids) for _, ids in best])),
             pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([scores for scores, _ in best]))],
            ["query", "id", "score"])

    rows = found.where(F.size("terms") > 0).select("id", "length", "terms", "counts")
    return rows.mapInArrow(search, "query long, id long, score long")


def _search_block(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    hashes, starts = term_hashes(queries["text"].combine_chunks())
    terms = np.unique(hashes)
    if not len(terms):
        return docs.sparkSession.createDataFrame([], "query long, rank int, id long, score long")
    asked = [np.unique(np.searchsorted(terms, hashes[a:b]), return_counts=True) for a, b in zip(starts, starts[1:])]
    found = cut(_known_terms(docs, terms))
    texts, all_terms = found.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(terms), "int64")
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # only queried terms
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()])
    best = _best_of_tasks(found, asked, weights, texts, max(all_terms, 1), k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    keys = F.array(*[F.lit(key) for key in queries["query"].to_pylist()])
    return ranked.select(F.get(keys, F.col("query").cast("int")).alias("query"), "rank", "id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text", block: int = 1_000) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` highest-scoring documents above 0 for each row of ``queries``.

    A document's score sums, over the query's terms with their repeats, the term's rarity times its saturating count,
    less for long documents. Of equal scores the smaller id comes first, and rows without an id last. Rows that repeat
    an id are ranked each for itself, in documents as in queries. NULL and blank texts find nothing and are not found.
    About ``block`` queries at a time are held by the driver and each task.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    asked = cut(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id).alias("key"),
                               F.col(query_text).alias("text")))
    blocks = max(1, -(-asked.count() // block))
    part = F.pmod(F.xxhash64("query"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [
        cut(_search_block(docs, asked.where(part == i).select("query", "text").toArrow(), k)) for i in range(blocks)])
    return (found.join(asked.select("query", "key"), "query")
            .select(F.col("key").alias(query_id), "rank", F.col("id").alias(doc_id), "score"))
