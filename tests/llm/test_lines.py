import random

import numpy as np
import pyarrow as pa

from smogwatch.llm import lines
from smogwatch.llm.lines import without_repeated_lines


def expected(texts):
    """Each line compared with all earlier ones."""
    seen, out = [], {}
    for doc_id, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.encode().lower().split())
            if not any(5 * len(words & s) >= 4 * len(words | s) for s in seen if words):
                kept.append(line)
            if words:
                seen.append(words)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def test_matches_comparing_all_lines(spark):
    rng = random.Random(3)  # lines made up for the test: few words, so that many are alike, and edited copies
    texts = {0: None, 1: "", 2: "\n\n", 3: "one", 4: "One\n", 5: "a b c d\na b c d e\nd c b a", 6: "x " * 20_000}
    lines = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=rng.choice([2, 5, 9, 30, 60]))) for _ in range(60)]
    for doc_id in range(7, 90):
        chosen = []
        for line in rng.choices(lines, k=4):
            words = line.split()
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(9000)}"
            chosen.append(" ".join(words))
        texts[doc_id] = "\n".join(chosen)
    docs = spark.createDataFrame([(i, t, "n") for i, t in texts.items()], "doc_id long, text string, n_lines string")
    rows = without_repeated_lines(docs.repartition(5)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == expected(texts) and len(rows) == len(texts)
    assert all(r["n_removed"] == (len((texts[r["doc_id"]] or "").split("\n")) - len((r["text"] or "").split("\n"))
                                  if r["text"] else r["n_removed"]) for r in rows)


def test_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b\nc"), (1, "a b\nc"), (2, "a b\nd")], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["text"]) for r in without_repeated_lines(docs).collect())
    assert rows == [(0, "a b"), (1, "a b\nc"), (1, "a b\nc"), (2, "d")]
    assert without_repeated_lines(docs.limit(0)).collect() == []


def test_text_with_more_than_a_million_lines(spark):
    line, other = "one two three four five", "six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"{line}\n" + "\n" * (1 << 20) + f"{other}\n{line}"), (2, other)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in without_repeated_lines(docs.coalesce(1)).collect()}
    assert rows[1]["n_removed"] == 1 and rows[1]["text"] == f"{line}\n" + "\n" * (1 << 20) + other
    assert rows[2]["n_removed"] == 1 and rows[2]["text"] == ""


def test_word_sets_are_taken_where_the_texts_lie(spark):
    docs = spark.createDataFrame([(1, "a b\n\nB b a c"), (2, "a b"), (3, None)], "doc_id long, text string")
    sets = lines._word_sets(docs, spark.createDataFrame([(1, 0), (1, 2), (2, 0)], "doc_id long, line int"))
    assert "Exchange" not in sets._jdf.queryExecution().executedPlan().toString()
    found = {tuple(r["at"]): set(r["items"]) for r in sets.collect()}
    assert found[1, 0] == found[2, 0] < found[1, 2] and [len(found[k]) for k in ((1, 0), (1, 2))] == [2, 3]


def test_bits_tell_edited_copies_apart():
    """Two edits of one line that are less alike than the limit seldom pass for a possible match."""
    rng = random.Random(5)  # lines made up for the test
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(f"x{rng.random()}" if i in changed else w for i, w in enumerate(base))
             for changed in (rng.sample(range(60), 5) for _ in range(100))]
    rows = next(lines._describe(pa.array(range(100)), pa.array(texts), np.ones(1 << 22, "uint8")))
    bits = np.stack([rows["bits0"].to_numpy(), rows["bits1"].to_numpy()])
    differ = np.bitwise_count((bits[:, :, None] ^ bits[:, None]).view("uint64")).sum(0)
    possible = 9 * differ <= 120
    assert possible.diagonal().all() and possible.sum() - 100 < 0.25 * 100 * 99


def test_first_line_of_each_word_set_is_found_without_sorting(spark):
    same = (5, 6, 4, 1, 2, [7, 8])
    rows = [(3, 0, *same), (-2, 9, *same), (-2, 4, *same), (1 << 62, 1, 5, 7, 4, 1, 2, [])]
    found = lines._classes(spark.createDataFrame(rows, "doc_id long, line int, h1 long, h2 long, n int, bits0 long, bits1 long, prefix array<int>"))
    assert {(r["h1"], r["h2"]): (tuple(r["at"]), r["rows"], r["prefix"]) for r in found.collect()} == {
        (5, 6): ((-2, 4), 3, [7, 8]), (5, 7): ((1 << 62, 1), 1, [])}
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()


def test_words_are_counted_over_all_tasks(spark):
    docs = spark.createDataFrame([("a b A",), (None,), ("b c\na",)], "text string").repartition(3)
    counts = lines._word_counts(docs)
    assert sorted(counts[counts > 0]) == [1, 2, 3] and len(counts) == 1 << 22
