import os

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from smogwatch.llm import bpe

ODD_TEXTS = [None, "", " ", "  a  b\t\n c \n\n", "don't I'LL x's", "aaaa" * 300, "Ünïcödé ß Σ 東京 🙂🙂", "a\x1c!\x1cb \x85 c\xa0 d",
             "1234567 89²", "x" * 5000 + " " * 5000 + "y", "<|endoftext|>", "=" * 999, "the the the", "the the the"]


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_merging_by_rank(spark, odd_docs, ranks, reference):
    made = spark.createDataFrame([(i, t, "kept", [i]) for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, lang string, token_ids array<int>")
    for docs in (made, odd_docs):
        rows = bpe.with_token_ids(docs, ranks).collect()
        assert len(rows) == docs.count()
        assert all(r["token_ids"] == reference.encode_ordinary(r["text"] or "") for r in rows)


def test_round_trip_gives_back_the_bytes(spark, ranks):
    docs = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    coder = bpe.ByteBPE(spark, ranks)
    rows = docs.withColumn("ids", coder.encode(F.col("text"))).withColumn("back", coder.decode(F.col("ids"))).collect()
    assert all(bytes(r["back"]) == (r["text"] or "").encode() for r in rows)
    nothing = docs.select(coder.decode(F.lit(None).cast("array<int>")).alias("back")).first()
    assert bytes(nothing["back"]) == b""


def test_lists_of_ids_are_decoded_at_once(ranks):
    coder = bpe.BytePairCoder(ranks)
    ids = pa.array([[], coder.encode("Été 🙂"), None, coder.encode("a b")], pa.list_(pa.int32()))
    for rows in (ids, ids.slice(1)):
        assert coder.decode(rows).to_pylist() == [b"", "Été 🙂".encode(), b"", b"a b"][-len(rows):]
    with pytest.raises(ValueError):
        coder.decode(pa.array([[0, None]], pa.list_(pa.int32())))


def test_empty_table(spark, ranks):
    assert bpe.with_token_ids(spark.createDataFrame([], "text string"), ranks).collect() == []


def test_round_trip_takes_one_python_step(spark, ranks):
    docs = spark.createDataFrame([("Été 🙂",), ("",), (None,)], "text string")
    coder = bpe.ByteBPE(spark, ranks)
    both = docs.select("text", coder.round_trip(F.col("text")).alias("coded")).select("text", "coded.*", coder.encode(F.col("text")).alias("alone"))
    assert [(bytes(r["decoded"]), r["ids"]) for r in both.collect()] == [((r["text"] or "").encode(), r["alone"]) for r in both.collect()]
    plan = docs.select(coder.round_trip(F.col("text")).alias("coded")).select(F.size("coded.ids"), F.sha2("coded.decoded", 256))
    assert plan._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_memory_of_parts_is_bounded_and_keeps_those_in_use():
    asked = []
    recent = bpe._Recent(lambda key: asked.append(key) or -key, 10)
    for key in range(1, 100):
        assert recent[key] == -key and recent[1] == -1
        assert len(recent) + len(recent.older) <= 10
    assert asked.count(1) == 1
