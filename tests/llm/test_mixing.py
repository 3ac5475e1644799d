import pytest
from pyspark.sql import functions as F

from smogwatch.llm import mixing


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts made up for the test: each domain has words of its own."""
    rows = [(f"{domain}{i % 7} {domain}{i % 5} filler number{i}", domain) for domain in ("red", "blue") for i in range(200)]
    return spark.createDataFrame([*rows, (None, "red"), ("x", None)], "text string, domain string")


def test_expected_tokens_match_the_targets(spark, labelled):
    docs = labelled.where("text IS NOT NULL").withColumn("doc_id", F.monotonically_increasing_id()).withColumn("rate", F.lit("x"))
    rows = mixing.mix(docs, labelled, {"red": 0.8, "blue": 0.2}).collect()
    total = sum(r["n_tokens"] for r in rows)
    assert len(rows) == docs.count()
    assert sum(r["rate"] * r["n_tokens"] * r["red"] for r in rows) == pytest.approx(0.8 * total, rel=1e-3)
    assert sum(r["rate"] * r["n_tokens"] * r["blue"] for r in rows) == pytest.approx(0.2 * total, rel=1e-3)
    assert all(r["rate"] >= 0 and abs(r["copies"] - r["rate"]) < 1 for r in rows)


def test_without_repeats_no_domain_needs_more_than_it_has(spark, labelled):
    docs = labelled.where("text IS NOT NULL").withColumn("doc_id", F.monotonically_increasing_id())
    rows = mixing.mix(docs, labelled, {"red": 0.9, "blue": 0.1}, repeat=False).collect()
    assert max(r["rate"] for r in rows) < 1.05
    assert sum(r["copies"] for r in rows if r["red"] > 0.9) >= 195


def test_odd_rows(spark, labelled):
    docs = spark.createDataFrame([(None, None), (None, "red1"), (1, ""), (2, "red1 red2"), (2, "red1 red2"), (3, "blue " * 50_000)],
                                 "doc_id long, text string")
    rows = {r["doc_id"]: r for r in mixing.mix(docs, labelled, {"red": 0.5, "blue": 0.5}).collect()}
    assert set(rows) == {None, 1, 2, 3} and rows[2]["n_tokens"] == 4 and rows[1]["n_tokens"] == 1
    assert mixing.mix(docs.limit(0), labelled, {"red": 0.5, "blue": 0.5}).collect() == []
    assert len(mixing.mix(docs, labelled.limit(0), {"red": 0.5, "blue": 0.5}).collect()) == 4


def test_thinning_counts_each_document_by_its_shares(spark):
    rows = [(i, 10, 1.0, 0.0) for i in range(90)] + [(i, 10, 0.4, 0.6) for i in range(90, 120)] + [(i, 10, 0.0, 1.0) for i in range(120, 150)]
    shares = spark.createDataFrame(rows, "doc_id long, n_tokens long, p0 double, p1 double")
    found = mixing.thinning_rates(shares, [0.8, 0.2], whole=0).collect()
    good, bad = (sum(r["rate"] * r["n_tokens"] * r[p] for r in found) for p in ("p0", "p1"))
    assert bad == pytest.approx(0.25 * good, rel=1e-3)
    rate = {r["p1"]: r["rate"] for r in found}
    assert rate[0.0] == 1.0 and 1.0 > rate[0.6] > rate[1.0] >= 0.0


def test_only_known_terms_are_unfolded(spark):
    weights = spark.createDataFrame([("", 0.0, 0.0), ("red", 2.0, -2.0), ("x!!", -1.0, 1.0)], "term string, w0 double, w1 double")
    docs = spark.createDataFrame([(1, " Red  RED apple!!\n"), (2, "\tpear"), (3, None)], "doc_id long, text string")
    shares = mixing.domain_shares(docs, weights, 2)
    assert {r["doc_id"]: r["n_tokens"] for r in shares.collect()} == {1: 4, 2: 2, 3: 1}
    assert {r["doc_id"]: round(r["p0"], 3) for r in shares.collect()} == {1: 0.881, 2: 0.5, 3: 0.5}
    plan = shares._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" in plan and plan.count("split(") == 2  # each text is split twice only
