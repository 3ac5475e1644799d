import math
from collections import Counter

import pytest

from smogwatch.llm.scoring import fit_language_model, with_log_probability

TEXTS = ["a b a b a b c", "A b d", None, "", "e " * 5, "c d c d a b"]  # made up for the test


@pytest.mark.parametrize("sent", [(0, 0), (3, 1), (100, 100)])
def test_scores_equal_those_by_plain_counting(spark, sent):
    texts = [*TEXTS, "new a b", "b new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = lambda t: [*(t or "").lower().split(), None]
    words = Counter(w for t in TEXTS for w in tokens(t))
    pairs = Counter(p for t in TEXTS for p in zip(tokens(t), tokens(t)[1:]))
    pairs = {p: n for p, n in pairs.items() if n >= 2}
    total = sum(words.values())
    alone = lambda w: (words[w] + 0.1) / (total + 0.1 * (len(words) + 1))

    def after(a, b):
        share = {p: (n - 0.7) / words[a] for p, n in pairs.items() if p[0] == a}
        return share.get((a, b), 0) + (1 - sum(share.values())) * alone(b)

    model = fit_language_model(docs.where(f"doc_id < {len(TEXTS)}"), 2, *sent)
    rows = with_log_probability(docs, model, ["doc_id"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(t), sum(w in words for w in t))
        assert r["base_score"] == pytest.approx(sum(math.log10(alone(w)) for w in t))
        assert r["score"] == pytest.approx(math.log10(alone(t[0])) + sum(math.log10(after(a, b)) for a, b in zip(t, t[1:])))


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert with_log_probability(docs, fit_language_model(docs.where("false")), ["doc_id"]).first()["n_known"] == 0
