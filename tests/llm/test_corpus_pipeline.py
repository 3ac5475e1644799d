import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("n_low, n_toxic, low_left", [(50, 5, (50, 50)), (50, 0, (50, 50)), (400, 0, (60, 120))])
def test_good_text_stays_however_little_bad_text_there_is(spark, tmp_path, n_low, n_toxic, low_left):
    """Texts made up for the test: each kind has words of its own."""
    kinds = ["good"] * 1000 + ["low"] * n_low + ["toxic"] * n_toxic
    docs = spark.createDataFrame([(i, f"{kind} {kind}{'abcdefg'[i % 7]} filler{i}", "en", "s", 1) for i, kind in enumerate(kinds)], DOCS)
    labels = [(i, int(kind == "good"), int(kind == "toxic")) for i, kind in enumerate(kinds)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = [kinds[r["doc_id"]] for r in corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).collect()]
    assert left.count("good") == 1000 and left.count("toxic") == n_toxic
    assert low_left[0] <= left.count("low") <= low_left[1]


def test_rows_without_an_id_stay_and_repeated_rows_stay_once(spark, tmp_path):
    text = lambda i: " ".join(f"{word}{i}" for word in ("one", "two", "three", "four", "five", "six"))
    ids = [None, *range(1, 20), 7, 7]
    docs = spark.createDataFrame([(i, text(i), "en", "s", 1) for i in ids], DOCS)
    spark.createDataFrame([(i, 1, 0) for i in range(1, 20)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    for stage in (corpus_pipeline.remove_near_duplicates, corpus_pipeline.mix_domains):
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] or 0 for r in docs.collect()) == list(range(20))


def _folder(spark, path, docs):
    """A folder of documents made up for the test, all labelled as good."""
    docs.write.parquet(str(path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").where("doc_id IS NOT NULL").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_all_stages_in_a_row(spark, tmp_path):
    words = {"en": "the river runs under stone bridges while people watch boats".split(),
             "de": "unter steinernen Brücken fließt ruhig dieser Fluss durch Wiesen".split()}
    draw = random.Random(1)
    text = lambda lang, i: " ".join(draw.choice(words[lang]) + draw.choice("abcdefghij") for _ in range(12))
    rows = [(i, text(lang, i), lang, "s", 1, "extra") for i in range(40) for lang in ["en" if i % 2 else "de"]]
    odd = [(100, None, "en", "s", None, None), (101, "", None, None, 0, "x"), (102, "12 34", "en", "s", 5, "x"),
           (3, rows[3][1], "en", "s", 1, "extra"), (103, rows[4][1], "de", "t", 1, "extra"), (104, "the river " * 30_000, "en", "s", 1, "")]
    docs = spark.createDataFrame(rows + odd, DOCS + ", text_bytes string")
    left = corpus_pipeline.run(spark, _folder(spark, tmp_path, docs)).collect()
    ids = [r["doc_id"] for r in left]
    assert len(ids) == len(set(ids)) and not {100, 101, 102, 103} & set(ids)
    assert {*range(40), 104} == set(ids)
    assert all(len(r["token_ids"]) > 0 for r in left)


def test_an_empty_table_stays_empty(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, spark.createDataFrame([], DOCS))).collect() == []
