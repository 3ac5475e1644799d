import random
import re

import numpy as np
import pyarrow as pa
import pytest

from smogwatch.llm.graph import components
from smogwatch.llm.near_duplicates import near_duplicates, parity
from smogwatch.llm.words import hash_words, in_parts, text_bytes

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingle_set(text, size):
    words = WORD.findall((text or "").encode().lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts, size, percent):
    """Smallest id reachable, comparing all pairs."""
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    found = {i: i for i in texts}
    changed = True
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(found[i], found[j])
            changed |= found[i] != low or found[j] != low
            found[i] = found[j] = low
    return {i: (len(sets[i]), found[i]) for i in texts}


def made_texts():
    """Random words made up for the test: chains of small edits, copies, and blank or short texts."""
    rng = random.Random(5)
    texts = [None, "", "  ", "one", "ONE", "two words", "Two  words\n", "a b c", "x" * 50_000]
    for size in (12, 60, 200):
        for _ in range(4):
            words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            for _ in range(15):
                texts.append(" ".join(words))
                words = list(words)
                words[rng.randrange(size)] = f"w{rng.randrange(10**6)}"
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_components_match_comparing_all_pairs(spark, size, percent):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, -1) for i, t in texts.items()], "doc_id long, text string, component_id int")
    rows = near_duplicates(docs, shingle_words=size, min_percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_force(texts, size, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows) and len(rows) == len(texts)


def test_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (2, "A b c d"), (None, None)],
                                 "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicates(docs, shingle_words=3).collect()), key=str)
    assert rows == [(2, 2, 2, True), (3, 2, 2, False), (3, 2, 2, False), (None, 0, None, True), (None, 2, None, True)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(i, 999) for i in range(20)]
    found = dict(map(tuple, components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()))
    assert all(found[i] == 100 for i in range(100, 161)) and all(found[i] == 0 for i in [*range(20), 999])


def test_word_hashes_do_not_depend_on_blocks_or_slices():
    texts = pa.array(["skipped", None, "The the\tTHE", "", "é É", "end", "x" * 3_000_000 + " y", "the"])[1:]
    hashes, starts = hash_words(*text_bytes(texts))
    assert (starts[1:] - starts[:-1]).tolist() == [0, 3, 0, 2, 1, 2, 1]
    assert len(set(hashes[:3].tolist())) == 1 and hashes[3] != hashes[4] and hashes[-1] == hashes[0]


def test_parity_bits_never_rule_out_a_link():
    rng = np.random.default_rng(5)
    for size in (1, 30, 400, 5_000):
        a = np.unique(rng.integers(0, 1 << 63, size).astype("uint64"))
        b = np.union1d(a[len(a) // 10:], rng.integers(0, 1 << 63, size // 10).astype("uint64"))
        differ = sum(int(x).bit_count() for x in parity(a) ^ parity(b))
        assert differ <= len(np.setxor1d(a, b))


def test_long_batches_are_read_in_parts():
    batches = [pa.RecordBatch.from_pydict({"id": list(range(n))}) for n in (1200, 0, 3)]
    parts = list(in_parts(batches))
    assert [len(part) for part in parts] == [512, 512, 176, 3]
    assert [i for part in parts for i in part["id"].to_pylist()] == [*range(1200), *range(3)]
