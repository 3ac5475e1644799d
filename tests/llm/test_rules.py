import re
from collections import Counter

from smogwatch.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "a b c a b c", "x x x x x", "a\n\na\na ", "é é\xa0é # $%", "a b c " * 3000, "a b c d a b c"]


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_counts_match_plain_loops(spark, odd_docs):
    made = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD)], "doc_id long, text string, n_words int")
    for docs in (made, odd_docs):
        for r in rules.with_text_rules(docs).collect():
            expected = counts(r["text"])
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
            assert r["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_hosts_that_mostly_fail_lose_their_good_documents(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "short"
    rows = [("good", good)] * 40 + [("good", bad)] * 2 + [("bad", bad)] * 95 + [("bad", good)] * 5 + [(None, good)] * 3
    docs = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(rows)], "doc_id long, source string, text string")
    kept = {r["doc_id"]: r["kept"] for r in rules.with_quality_verdict(docs).collect()}
    assert len(kept) == len(rows)
    assert {rows[i][0] for i, k in kept.items() if k} == {"good", None}
    assert sum(kept.values()) == 43


def test_small_hosts_are_shrunk_towards_the_mean(spark):
    rows = [("a", i < 5) for i in range(100)] + [("b", i < 10) for i in range(100)] + [("tiny", True)]
    rates = rules.host_failure_rates(spark.createDataFrame(rows, "source string, base_failed boolean"), "source")
    rate = {r["source"]: r["failure_rate"] for r in rates.collect()}
    assert 0.05 < rate["a"] < rate["b"] < rate["tiny"] < 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert rules.with_quality_verdict(docs).collect() == []
