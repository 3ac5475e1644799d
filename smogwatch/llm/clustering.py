"""K-means clusters of vectors, most of which are assigned from a short approximation.

Each component of a vector is also kept as the number of a cell, a few bits long. For every pair of centroids,
lookup tables say how much nearer one of them is at least, for any value in a cell. Summed over a vector's cells
this often settles its centroid. Full vectors are fetched only where the intervals overlap, and where a vector
moves to another cluster, so that the clusters' sums can follow. All arithmetic is in whole numbers.

Full vectors lie in a table bucketed by row, so fetching them shuffles only what asks for them.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.storage import cut
from smogwatch.session import run_folder

_BITS = 6
_SAMPLE = 4_096  # vectors that the cells' edges come from
_LARGEST = 1 << 27  # squared distances of larger components don't fit 64 bits
_STATE = "row long, cells binary, cluster int"


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().astype("int64").reshape(len(lists), width)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, one row for each centroid."""
    return np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids])


class Cells:
    """Cells of vector components, ``2 ** _BITS`` for each dimension, packed into bytes."""

    def __init__(self, sample: np.ndarray):
        """Edges that deal the sample evenly; values outside it have no cell."""
        shares = np.linspace(0, 1, 2 ** _BITS + 1)
        self.edges = np.quantile(sample, shares, axis=0).round().astype("int64").T
        self.edges[:, -1] += 1  # the last cell holds the largest value

    def pack(self, vectors: np.ndarray) -> list[bytes | None]:
        """NULL for vectors with a component outside all cells."""
        codes = np.stack([np.searchsorted(edges, column, side="right") - 1 for edges, column in zip(self.edges, vectors.T)], 1)
        inside = ((vectors >= self.edges[:, 0]) & (vectors < self.edges[:, -1])).all(axis=1)
        bits = np.unpackbits(codes.astype("uint8")[:, :, None], axis=2)[:, :, -_BITS:]
        packed = np.packbits(bits.reshape(len(vectors), -1), axis=1)
        return [row.tobytes() if known else None for row, known in zip(packed, inside)]

    def unpack(self, cells: list[bytes]) -> np.ndarray:
        packed = np.frombuffer(b"".join(cells), "uint8").reshape(len(cells), -1)
        bits = np.unpackbits(packed, axis=1, count=len(self.edges) * _BITS).reshape(len(cells), -1, _BITS)
        return bits @ (1 << np.arange(_BITS)[::-1])

    def nearest(self, codes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """The nearest centroid of each row of cells; -1 where the cells leave it open."""
        low, high = self.edges[:, :-1], np.maximum(self.edges[:, 1:] - 1, self.edges[:, :-1])
        dimension = np.arange(len(self.edges))
        middle = [((low + high) / 2 - c[:, None]) ** 2 for c in centroids]
        likeliest = np.argmin([table[dimension, codes].sum(axis=1) for table in middle], axis=0)
        settled = np.ones(len(codes), bool)
        for mine in np.unique(likeliest):
            rows = np.flatnonzero(likeliest == mine)
            c = centroids[mine][:, None]
            for other in np.delete(np.arange(len(centroids)), mine):
                o = centroids[other][:, None]
                nearer = np.minimum((low - o) ** 2 - (low - c) ** 2, (high - o) ** 2 - (high - c) ** 2)
                settled[rows] &= nearer[dimension, codes[rows]].sum(axis=1) > 0
        return np.where(settled, likeliest, -1)


def _store(rows: DataFrame) -> str:
    """Write ``rows`` as a table bucketed by ``row``; its files stay under the checkpoint folder while the application runs."""
    spark = rows.sparkSession
    path = run_folder(spark, "vectors")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    name, buckets = path.rsplit("/", 1)[1].replace("-", "_"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(buckets, "row").write.bucketBy(buckets, "row").sortBy("row").option("path", path)
     .saveAsTable(name))
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return name


def _turn(vectors: DataFrame, state: DataFrame, cells: Cells, centroids: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """The state with each vector at its nearest centroid, and how that changes the clusters' sums and sizes."""
    k, width = centroids.shape

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch["cells"].to_pylist()
            known = np.flatnonzero([row is not None for row in packed])
            cluster = np.full(len(packed), -1)
            if len(known):
                cluster[known] = cells.nearest(cells.unpack([packed[i] for i in known]), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["cells"], pa.array(cluster, pa.int32()), batch["cluster"]],
                ["row", "cells", "cluster", "before"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((k, width + 1), "int64")
        for batch in batches:
            x = _matrix(batch["vector"], width)
            cluster = distances(x, centroids).argmin(axis=0)
            before = batch["before"].to_numpy()
            counted = np.column_stack([x, np.ones(len(x), "int64")])
            for c in range(k):
                change[c] += counted[(cluster == c) & (before != c)].sum(axis=0)
                change[c] -= counted[(cluster != c) & (before == c)].sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["cells"], pa.array(cluster, pa.int32()), pa.nulls(len(x), pa.list_(pa.int64()))],
                ["row", "cells", "cluster", "change"])
        moved = np.flatnonzero(change.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(moved), pa.int64()), pa.nulls(len(moved), pa.binary()), pa.array(moved, pa.int32()),
             pa.array(list(change[moved]), pa.list_(pa.int64()))], ["row", "cells", "cluster", "change"])

    looked_up = cut(state.mapInArrow(look_up, f"{_STATE}, before int"))
    settled = (F.col("cluster") >= 0) & (F.col("cluster") == F.col("before"))
    fetched = cut(looked_up.where(~settled).join(vectors, "row").select("row", "cells", "before", "vector")
                  .mapInArrow(fetch, f"{_STATE}, change array<long>"))
    change = np.zeros((k, width + 1), "int64")
    sums = [F.sum(F.get("change", F.lit(i))) for i in range(width + 1)]
    for cluster, *summed in fetched.where("change IS NOT NULL").groupBy("cluster").agg(*sums).collect():
        change[cluster] = summed
    columns = ["row", "cells", "cluster"]
    return looked_up.where(settled).select(columns).unionByName(fetched.where("change IS NULL").select(columns)), change


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", dimensions: int = 64,
                    clusters: int = 8, rounds: int = 10, scale: int = 1_024, seed: str = "3:") -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for each vector with a cluster.

    Components become whole numbers, ``floor(scale * x)``. Vectors of another length, and those that are NULL or hold
    NULL, non-finite or huge components (from 2^27 once scaled), have no cluster and no row. The first centroids are
    the vectors whose ids come first by the SHA-256 of ``seed`` and the id; rows without an id are assigned, but start
    no cluster unless there are too few others. Where there are fewer vectors than ``clusters``, each starts its own.
    """
    values = F.col(embedding).cast("array<double>")
    usable = (F.size(values) == dimensions) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float(_LARGEST) / scale)))
    table = _store(vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("long").alias("id"),
        F.transform(values, lambda x: F.floor(x * scale).cast("int")).alias("vector")))
    spark = vectors.sparkSession
    rows = spark.table(table)
    hashed = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    first = rows.orderBy(F.asc_nulls_last(hashed), "vector").select("vector").limit(clusters).toArrow()
    if not first.num_rows:
        return spark.createDataFrame([], f"{vec_id} long, cluster int, distance long, cluster_inertia long, "
                                                     "inertia long, centroid_sha256 string")
    centroids = _matrix(first["vector"].combine_chunks(), dimensions)
    sample = rows.orderBy(F.xxhash64("row")).select("vector").limit(_SAMPLE).toArrow()
    cells = Cells(_matrix(sample["vector"].combine_chunks(), dimensions))

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = cells.pack(_matrix(batch["vector"], dimensions))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(packed, pa.binary()), pa.array(np.full(len(packed), -1), pa.int32())],
                ["row", "cells", "cluster"])

    state = rows.select("row", "vector").mapInArrow(approximate, _STATE)
    totals = np.zeros((len(centroids), dimensions + 1), "int64")
    for _ in range(rounds):
        state, change = _turn(rows, state, cells, centroids)
        totals += change
        sizes = totals[:, -1:]
        moved = np.where(sizes > 0, totals[:, :-1] // np.maximum(sizes, 1), centroids)
        if (moved == centroids).all():  # further rounds change nothing
            break
        centroids = moved
    assigned = _assigned(rows, centroids)
    spark.sql(f"DROP TABLE {table}")
    return _with_inertia(assigned, centroids, vec_id)


def _assigned(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = distances(_matrix(batch["vector"], centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(apart.argmin(axis=0), pa.int32()), pa.array(apart.min(axis=0))],
                ["id", "cluster", "distance"])

    return cut(rows.select("id", "vector").mapInArrow(assign, "id long, cluster int, distance long"))


def _with_inertia(assigned: DataFrame, centroids: np.ndarray, vec_id: str) -> DataFrame:
    inertia = {row["cluster"]: row["n"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    per_cluster = assigned.sparkSession.createDataFrame(
        [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(per_cluster), "cluster")  # one row for each cluster
            .select(F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
