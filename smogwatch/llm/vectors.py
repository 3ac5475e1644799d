"""Near-duplicate vectors by descent through a neighbour graph.

Each vector keeps a list of its nearest neighbours. The first lists come from tables in which vectors on the same
sides of random planes lie side by side. Then neighbours of neighbours are compared, round after round, until hardly
any new link turns up. A list grows while all of it are links; the vectors of lists that are full even so are compared
with all others, block by block. So is a sample of vectors, which tells the recall: while it is too low, more tables
are added, and in the end all pairs are compared.

The search works on vectors of one byte for each component. Whether a pair links is decided by the full vectors
wherever the short ones leave a doubt.
"""

from __future__ import annotations

import logging
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.graph import components
from smogwatch.llm.storage import cut

log = logging.getLogger(__name__)

_BLOCK = 8192
_ROWS = 512  # compared with a block at once
_DOUBT = 0.02  # how far the cosine of two short vectors may be off
_TABLES = 8  # sorted tables added at a time
_BESIDE = 1024  # vectors that are compared with each other in a table
_NEAREST = 8  # a list's length, unless more are links
_FULL = 64  # links in a list from which on a vector is compared with all others
_AROUND = 24  # neighbours, in either direction, that are compared with each other
_ENOUGH = 50  # links that the sample should have
_NEAR = "id long, near array<struct<cosine: double, id: long>>"


def _matrix(packed: pa.Array, kind: str = "float64") -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(packed.to_pylist()), kind).reshape(len(packed), -1).astype("float64", copy=False)


def _by_length(packed: pa.Array, kind: str = "float64") -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors, their places and their matrix."""
    sizes = np.array([len(x) for x in packed.to_pylist()], "int64")
    places = {size: np.flatnonzero(sizes == size) for size in np.unique(sizes).tolist()}
    return {size: (at, _matrix(packed.take(pa.array(at)), kind)) for size, at in places.items()}


def _unit_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> tuple[DataFrame, DataFrame]:
    """Each row's id and class (NULL if it has no direction), and each class's row count, unit and short vector."""
    values = F.col(embedding).cast("array<double>")
    usable = (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"),
                          F.when(usable & F.exists(values, lambda x: x != 0), values).alias("values"))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, short = [], []
            for row in batch["values"]:
                x = row.values.to_numpy(zero_copy_only=False)
                x = x / np.abs(x).max()
                short.append(np.rint(127 * x).astype("int8").tobytes())
                unit.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_arrays([batch["class"], batch["n"], pa.array(unit, pa.binary()), pa.array(short, pa.binary())],
                                             ["id", "n", "unit", "short"])

    classes = cut(rows.where("values IS NOT NULL AND id IS NOT NULL").groupBy("values").agg(
        F.min("id").alias("class"), F.count(F.lit(1)).alias("n")))
    return (cut(rows.join(classes, "values", "left").select("id", "class")),
            cut(classes.mapInArrow(scale, "id long, n long, unit binary, short binary")))


def _cosines(short: np.ndarray) -> np.ndarray:
    """Cosines of all pairs of rows, the same for a pair wherever it is met; -2 for a row with itself."""
    length = np.sqrt((short * short).sum(1))
    cosines = short @ short.T / (length[:, None] * length)
    np.fill_diagonal(cosines, -2)
    return cosines


def _lists(ids: np.ndarray, others: np.ndarray, cosines: np.ndarray, keep: np.ndarray) -> pa.RecordBatch:
    """For each of ``ids`` those of its row in ``others`` that ``keep`` marks."""
    used = keep.any(1)
    ends = np.concatenate([[0], np.cumsum(keep[used].sum(1))]).astype("int32")
    near = pa.StructArray.from_arrays([pa.array(cosines[keep]), pa.array(others[keep])], ["cosine", "id"])
    return pa.RecordBatch.from_arrays([pa.array(ids[used]), pa.ListArray.from_arrays(pa.array(ends), near)], ["id", "near"])


def _beside(units: DataFrame, first: int, min_cosine: float) -> DataFrame:
    """Neighbours from ``_TABLES`` tables, from number ``first`` on, each sorted by the sides of planes of its own."""
    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, (at, short) in _by_length(batch["short"], "int8").items():
                part = batch.take(pa.array(at))
                for table in range(first, first + _TABLES):
                    planes = np.random.default_rng([table, size]).standard_normal((size, 48))
                    code = (short @ planes > 0) @ (1 << np.arange(47, -1, -1))
                    same = [pa.array(np.full(len(at), value, "int32")) for value in (table, size)]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(code), part["id"], part["short"]],
                                                     ["table", "size", "code", "id", "short"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = np.any([np.diff(batch[name].to_numpy()) != 0 for name in ("table", "size")], axis=0)
            bounds = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
            for begin, end in zip(bounds, bounds[1:]):
                for at in range(begin, end, _BESIDE):
                    part = batch.slice(at, min(_BESIDE, end - at))
                    ids, cosines = part["id"].to_numpy(), _cosines(_matrix(part["short"], "int8"))
                    best = np.argpartition(-cosines, min(_FULL, len(ids) - 1), axis=1)[:, :_FULL]
                    best = np.take_along_axis(best, np.argsort(-np.take_along_axis(cosines, best, 1), axis=1), 1)
                    cosines = np.take_along_axis(cosines, best, 1)
                    yield _lists(ids, ids[best], cosines, (cosines > -2) & (
                        (np.arange(best.shape[1]) < _NEAREST) | (cosines >= min_cosine - _DOUBT)))

    order = ["table", "size", "code", "id"]
    codes = units.select("id", "short").mapInArrow(sides, "table int, size int, code long, id long, short binary")
    return codes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, _NEAR)


def _merged(lists: DataFrame, min_cosine: float) -> DataFrame:
    """One list for each vector: its nearest neighbours, and more while all are links."""
    near = F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))), asc=False)
    links = F.size(F.filter("near", lambda x: x["cosine"] >= min_cosine - _DOUBT))
    merged = lists.groupBy("id").agg(near.alias("near")).withColumn("links", F.least(links, F.lit(_FULL)))
    return cut(merged.withColumn("near", F.slice("near", F.lit(1), F.greatest("links", F.lit(_NEAREST)))))


def _pairs(graph: DataFrame) -> DataFrame:
    """A row ``(a, b, cosine)`` for each neighbour ``b`` in the list of ``a``."""
    return graph.select(F.col("id").alias("a"), F.explode("near").alias("to")).select("a", F.col("to.id").alias("b"), "to.cosine")


def _descended(graph: DataFrame, units: DataFrame, min_cosine: float) -> DataFrame:
    """The lists after comparing the neighbours of each vector with each other."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            for row in range(batch.num_rows):
                ids, floor, short = members[row].values.flatten()
                cosines, ids = _cosines(_matrix(short, "int8")), ids.to_numpy()
                keep = (cosines > floor.to_numpy()[:, None]) & (cosines > -2)
                if keep.any():
                    yield _lists(ids, np.broadcast_to(ids, keep.shape), cosines, keep)

    open_lists = graph.where(F.col("links") < _FULL)
    last = F.when(F.size("near") >= _NEAREST, F.element_at("near", -1)["cosine"]).otherwise(-2.0)
    members = open_lists.select("id", F.least(last, F.lit(min_cosine - _DOUBT)).alias("floor")).join(units.select("id", "short"), "id")
    pairs = _pairs(open_lists)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")).distinct()
    nearest = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    around = (both.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= _AROUND).select("a", "b")
              .unionByName(open_lists.select(F.col("id").alias("a"), F.col("id").alias("b"))))
    groups = (around.join(members, F.col("b") == F.col("id")).groupBy("a")
              .agg(F.collect_list(F.struct("id", "floor", "short")).alias("members")))  # _AROUND and itself at most
    found = groups.select("members").mapInArrow(compare, _NEAR)
    return _merged(graph.select("id", "near").unionByName(found), min_cosine)


def _links_in(graph: DataFrame) -> int:
    return graph.agg(F.sum("links")).first()[0] or 0


def _refined(graph: DataFrame, units: DataFrame, min_cosine: float) -> DataFrame:
    """The lists after as many rounds as bring new links, but for one in a thousand."""
    before, links = -1, _links_in(graph)
    while links > before * 1.001:
        graph = _descended(graph, units, min_cosine)
        before, links = links, _links_in(graph)
    return graph


def _sure_links(graph: DataFrame, units: DataFrame, min_cosine: float) -> DataFrame:
    """Each link ``(a, b)`` of the graph once, after a look at the full vectors where the short ones leave a doubt."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [np.frombuffer(x, "float64") @ np.frombuffer(y, "float64") >= min_cosine
                    for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    pairs = (_pairs(graph).where(F.col("cosine") >= min_cosine - _DOUBT)
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "cosine").distinct())
    sure = F.col("cosine") >= min_cosine + _DOUBT
    of = lambda end, name: units.select(F.col("id").alias(end), F.col("unit").alias(name))
    checked = pairs.where(~sure).join(of("a", "x"), "a").join(of("b", "y"), "b").mapInArrow(check, "a long, b long")
    return cut(pairs.where(sure).select("a", "b").unionByName(checked))


def _reached(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows among the links ``(i, j)``, sorted by row, and the first column that each row and column reaches."""
    rows, begins, at = np.unique(i, return_index=True, return_inverse=True)
    first = np.arange(n)
    while True:
        row = np.minimum.reduceat(first[j], begins)
        nearer = first.copy()
        np.minimum.at(nearer, j, row[at])
        if np.array_equal(nearer, first):
            return rows, row, first
        first = nearer


def _exact_links(units: DataFrame, block: int, min_cosine: float) -> DataFrame:
    """``(a, b, n)`` from comparing a block with itself and later ones.

    ``a`` and ``b`` are joined by links, and the sum of ``n`` over a vector's rows counts those that it links with.
    """
    mine = units.where(F.col("block") == block).select("id", "n", "unit").toArrow().combine_chunks()
    shared = units.sparkSession.sparkContext.broadcast(
        (mine["id"].to_numpy(), mine["n"].to_numpy(), _by_length(mine["unit"])))

    def rows(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n.astype("int64"))], ["a", "b", "n"])

    def linked_pairs(part: pa.RecordBatch, own: dict) -> tuple[np.ndarray, np.ndarray]:
        """Places of linked vectors in ``part`` and in the block, sorted by the first."""
        pairs = [np.empty((2, 0), "int64")]
        for size, (at, x) in _by_length(part["unit"]).items():
            if size in own:
                i, j = np.nonzero(x @ own[size][1].T >= min_cosine)
                pairs.append(np.array([at[i], own[size][0][j]]))
        i, j = np.concatenate(pairs, axis=1)
        order = np.argsort(i, kind="stable")
        return i[order], j[order]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weight, own = shared.value
        every = np.arange(len(ids))
        counts, told = np.zeros(len(ids)), every
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                others, n = part["id"].to_numpy(), part["n"].to_numpy()
                i, j = linked_pairs(part, own)
                apart = others[i] != ids[j]
                i, j = i[apart], j[apart]
                if not len(i):
                    continue
                linked, row, column = _reached(i, j, len(ids))
                yield rows(others[linked], ids[row], np.bincount(i, weight[j])[linked])
                new = np.flatnonzero((column != every) & (column != told))
                yield rows(ids[new], ids[column[new]], np.zeros(len(new)))
                told = np.where(column != every, column, told)
                later = (part["block"].to_numpy() > block)[i]  # within the block each pair is met from both sides
                counts += np.bincount(j[later], n[i[later]], len(ids))
        found = np.flatnonzero(counts)
        yield rows(ids[found], ids[found], counts[found])

    return units.where(F.col("block") >= block).mapInArrow(compare, "a long, b long, n long")


def _compared_with_all(units: DataFrame, chosen: Column, min_cosine: float) -> tuple[DataFrame, DataFrame]:
    """``units`` with ``exact``, which marks the chosen vectors, and all their links as ``_exact_links`` gives them."""
    blocks = -(-units.where(chosen).count() // _BLOCK)
    block = F.when(chosen, F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1)))).otherwise(blocks)
    tasks = 4 * units.sparkSession.sparkContext.defaultParallelism
    dealt = cut(units.select("id", "n", "unit", block.alias("block"), chosen.alias("exact")).repartition(tasks))
    none = units.select(F.col("id").alias("a"), F.col("id").alias("b"), "n").limit(0)
    return dealt, reduce(DataFrame.unionByName, [cut(_exact_links(dealt, i, min_cosine)) for i in range(blocks)], none)


def _weighted(links: DataFrame, units: DataFrame) -> DataFrame:
    """Links from both sides as ``(a, b, n)``, where ``n`` is the number of rows that ``b`` stands for."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(units.select(F.col("id").alias("b"), "n"), "b").select("a", "b", "n")


def _recall(links: DataFrame, graph: DataFrame, units: DataFrame, sample: int, min_cosine: float) -> float:
    """The share of links found, over a sample of vectors that grows until it has enough links to judge by."""
    total = units.count()
    while True:
        chosen = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(max(1, total // sample))) == 0
        dealt, exact = _compared_with_all(units, chosen, min_cosine)
        judged = (dealt.where("exact").select(F.col("id").alias("a"))
                  .join(graph.where(F.col("links") < _FULL).select(F.col("id").alias("a")), "a"))
        count = lambda found: found.join(judged, "a").agg(F.sum("n")).first()[0] or 0
        there = count(exact)
        if there >= _ENOUGH or sample >= min(total, 16 * _BLOCK):
            return count(_weighted(links, units)) / there if there else 1.0
        sample *= 4


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", min_cosine: float = 0.9,
                 min_recall: float = 0.99, sample: int = 2048) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    Links join vectors of equal length with a cosine of at least ``min_cosine``. Of a sample of at least ``sample``
    vectors, ``min_recall`` of all links must be found; the log tells the share. Vectors that are NULL, empty or zero,
    or hold NULL or non-finite values, link with nothing. Rows without an id do neither and are kept.
    """
    rows, units = _unit_vectors(vectors, vec_id, embedding)
    graph = units.select("id", F.expr("CAST(array() AS array<struct<cosine: double, id: long>>)").alias("near"))
    for tables in (0, _TABLES, 3 * _TABLES):
        more = [_beside(units, at, min_cosine) for at in range(tables, 2 * tables + _TABLES, _TABLES)]
        graph = _refined(_merged(reduce(DataFrame.unionByName, more, graph.select("id", "near")), min_cosine), units, min_cosine)
        links = _sure_links(graph, units, min_cosine)
        recall = _recall(links, graph, units, sample, min_cosine)
        log.info("%.4f of the links found with %d tables", recall, 2 * tables + _TABLES)
        if recall >= min_recall:
            break
    full = graph.select("id", (F.col("links") >= _FULL if recall >= min_recall else F.lit(True)).alias("full"))
    units, exact = _compared_with_all(units.join(full, "id"), F.col("full"), min_cosine)

    settled = units.where("exact").select("id")
    for end in ("a", "b"):
        links = links.join(settled, F.col(end) == F.col("id"), "left_anti")
    links = cut(exact.unionByName(_weighted(links, units)))
    counted = links.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("others"))
    classes = (units.select(F.col("id").alias("class"), "n").join(counted, "class", "left")
               .join(components(links).withColumnRenamed("id", "class"), "class", "left"))
    return (rows.join(classes, "class", "left")
            .select(F.col("id").alias(vec_id), F.coalesce(F.coalesce("others", F.lit(0)) + F.col("n") - 1, F.lit(0)).alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(True))))
