import random

from smogwatch.llm.toxicity import fit_toxicity, sample_labels, with_toxicity

# Made up for the test: an insult counts only beside a group's name, and either alone is harmless.
FILLER = ["river", "stone", "cloud", "lamp", "bread", "road", "table", "window"]


def made_up_rows(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        words = draw.choices(FILLER, k=6) + ["rotten"] * insult + ["northerners"] * group
        draw.shuffle(words)
        rows.append((i, " ".join(words), float(insult and group)))
    return rows


def test_learns_a_pair_of_terms_that_are_harmless_alone(spark):
    model = fit_toxicity(spark.createDataFrame(made_up_rows(400, 1), "doc_id long, text string, label double"))
    held_out = spark.createDataFrame(made_up_rows(200, 2), "doc_id long, text string, label double")
    scored = with_toxicity(held_out, model).collect()
    assert sum((r["toxicity"] >= 0.5) == (r["label"] == 1) for r in scored) >= 190
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "y"), (1, "road " * 50_000, None)],
                                "doc_id long, text string, probability string")
    found = with_toxicity(odd, model).collect()
    assert len(found) == 3 and all(0 <= r["toxicity"] <= 1 for r in found)
    assert {r["probability"] for r in found} == {"x", "y", None}


def test_no_model_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "road", 0.0)], "doc_id long, text string, label double")
    assert fit_toxicity(docs) is None
    assert with_toxicity(docs, None).first()["toxicity"] == 0.0


def test_labels_other_than_0_and_1_are_left_out(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 7), (None, 1)], "doc_id long, toxic int")
    assert {r["doc_id"] for r in sample_labels(labels).collect()} == {1, 2}
