import numpy as np
import pyarrow as pa

from smogwatch.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, component string"


def brute_force(vectors, min_cosine=0.9):
    """Links of each vector and the smallest id that they reach, comparing all pairs."""
    unit = {i: np.asarray(v, "float32").astype(float) / np.linalg.norm(np.asarray(v, "float32").astype(float))
            for i, v in vectors.items()}
    links = {i: {j for j in unit if j != i and unit[i] @ unit[j] >= min_cosine} for i in unit}
    found = {}
    for i in sorted(unit):
        reach = [i]
        while reach:
            j = reach.pop()
            if j not in found:
                found[j] = i
                reach.extend(links[j])
    return {i: (len(links[i]), found[i]) for i in unit}


def test_links_and_components_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.standard_normal(16) for i in range(60)}
    for group, noise in ((100, 0.05), (200, 0.3)):  # a tight group, and one in which some pairs don't link
        centre = rng.standard_normal(16)
        vectors |= {group + i: centre + noise * rng.standard_normal(16) for i in range(30)}
    vectors |= {300: vectors[100], 301: vectors[100]}  # exact copies
    expected = brute_force(vectors)
    odd = [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan")] * 16), (404, [None] + [1.0] * 15)]
    rows = [(i, [float(x) for x in v], "own column") for i, v in vectors.items()] + [(i, v, None) for i, v in odd]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (got[i]["n_links"], got[i]["component_id"]) for i in vectors} == expected
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _ in odd)
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_close_groups_that_only_distant_members_link(spark):
    """Each vector's nearest 299 are in its own group, but some pairs across the two groups link as well."""
    rng = np.random.default_rng(5)
    first = np.eye(64)[0]
    second = np.cos(0.5) * first + np.sin(0.5) * np.eye(64)[1]
    vectors = {i: (first, second)[i % 2] + 0.025 * rng.standard_normal(64) for i in range(600)}
    expected = brute_force(vectors)
    unit = np.array([v / np.linalg.norm(v) for v in vectors.values()])
    across = (unit[::2] @ unit[1::2].T >= 0.9).sum()
    assert 0 < across < 2_000 and {component for _, component in expected.values()} == {0}
    rows = [(i, [float(x) for x in v], None) for i, v in vectors.items()]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected


def test_vectors_link_only_with_those_of_their_length(spark):
    rows = [(1, [1.0, 0.0], None), (2, [2.0, 0.1], None), (3, [1.0, 0.0, 0.0], None), (4, [3.0, 0.0, 0.0], None), (5, [1.0], None)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}
