import hashlib
import random

import numpy as np
import pytest

from smogwatch.llm.clustering import Cells, cluster_vectors, distances


def plain_clusters(rows, k, rounds):
    """Lloyd's algorithm with every distance worked out."""
    x = np.array([[int(np.floor(1024 * v)) for v in values] for _, values in rows])
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())
    centroids = x[order[:k]]
    for _ in range(rounds):
        nearest = distances(x, centroids).argmin(axis=0)
        centroids = np.stack([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centroids[c]
                              for c in range(len(centroids))])
    apart = distances(x, centroids)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    nearest, total = apart.argmin(axis=0), int(apart.min(axis=0).sum())
    own = [int(apart.min(axis=0)[nearest == c].sum()) for c in range(len(centroids))]
    return [(row[0], int(c), int(apart[c, i]), own[c], total, digest[c]) for i, (row, c) in enumerate(zip(rows, nearest))]


def vectors(n, dimensions, seed):
    draw = random.Random(seed)
    middles = [[draw.uniform(-1, 1) for _ in range(dimensions)] for _ in range(6)]
    return [(i, [m + draw.gauss(0, 0.2) for m in draw.choice(middles)]) for i in range(n)]


@pytest.mark.parametrize("n,dimensions,rounds", [(700, 8, 10), (300, 3, 1), (5, 8, 3)])
def test_equals_plain_clustering(spark, n, dimensions, rounds):
    rows = vectors(n, dimensions, n)
    rows += [(n + i, rows[0][1]) for i in range(40)]  # one vector many times
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = cluster_vectors(given, dimensions=dimensions, clusters=6, rounds=rounds)
    assert sorted(map(tuple, found.collect())) == sorted(plain_clusters(rows, 6, rounds))
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("vectors_")]


def test_cells_settle_only_what_is_certain():
    x = np.array([values for _, values in vectors(2_000, 8, 3)])
    x = np.floor(x * 1024).astype("int64")
    cells, centroids = Cells(x[:500]), x[-6:]
    packed = cells.pack(x)
    known = [i for i, row in enumerate(packed) if row is not None]
    found = cells.nearest(cells.unpack([packed[i] for i in known]), centroids)
    nearest = distances(x[known], centroids).argmin(axis=0)
    assert (found[found >= 0] == nearest[found >= 0]).all() and (found >= 0).mean() > 0.5


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [5.0, 5.0]), (None, [5.0, 4.0]), (3, None), (4, []), (5, [1.0]),
            (6, [1.0, nan]), (7, [1.0, None]), (8, [inf, 1.0]), (9, [1e30, 1.0])]
    given = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, cluster int, row int")
    found = cluster_vectors(given, dimensions=2, clusters=2).collect()
    assert sorted((r["vec_id"] or 0) for r in found) == [0, 1, 1, 2]
    assert cluster_vectors(given.limit(0)).collect() == []
