from pyspark.sql import functions as F

from smogwatch.llm import language


def test_held_out_accuracy(spark, odd_docs):
    docs = odd_docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language.fit_languages(docs.where(~F.col("held_out")))
    rows = language.with_language(docs.where("held_out AND lang IS NOT NULL AND text IS NOT NULL"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["lang_score"] <= 1 for r in rows)


def test_odd_texts(spark):
    # Sentences made up for the test.
    known = [("the cat is on the mat", "en"), ("die Katze ist auf der Matte", "de"), (None, "en"), ("text", None)]
    model = language.fit_languages(spark.createDataFrame(known, "text string, lang string"))
    texts = [None, "", "12 + ² !!", "the cats", "Katzen", "the " * 500_000]
    docs = spark.createDataFrame([(t, "old", 7) for t in texts], "text string, lang_pred string, extra int")
    rows = {r["text"]: r for r in language.with_language(docs, model).collect()}
    assert [rows[t]["lang_pred"] for t in texts] == ["und", "und", "und", "en", "de", "en"]
    assert rows[None]["lang_score"] == 0 and rows[None]["extra"] == 7


def test_unseen_words_fall_back_to_the_longest_known_characters(spark):
    model = language.fit_languages(spark.createDataFrame([("abcde", "x"), ("vwxyz", "y")], "text string, lang string"))
    assert (model.word_scores("qabcdq") == model.frequencies[model.grams["abcd"]]).all()
    assert (model.word_scores("qz") == model.frequencies[model.grams["z"]]).all()


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = language.fit_languages(empty)
    assert language.with_language(empty, model).collect() == []
    one = spark.createDataFrame([("words",)], "text string")
    assert language.with_language(one, model).first()["lang_pred"] == "und"


def test_filtering_by_language_predicts_once(spark):
    docs = spark.createDataFrame([(1, "one two", "en"), (2, "un deux", "fr")], "doc_id long, text string, lang string")
    found = language.with_language(docs, language.fit_languages(docs)).where("lang_pred = 'en' AND lang_score > 0.5")
    assert [r["doc_id"] for r in found.collect()] == [1]
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
