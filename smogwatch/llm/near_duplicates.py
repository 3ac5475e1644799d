"""Near-duplicate documents by MinHash and exact confirmation.

One hash of each shingle gives all minima: its top bits choose one of the signature's bins and
each bin keeps its smallest hash (one-permutation hashing). An empty bin takes the value of the
first filled bin in an order of its own, the same for all documents (optimal densification).
Documents that agree on all bins of a band share a bucket, where each is compared with one hub
alone, so a bucket of n documents gives n - 1 pairs. The hub is the document that shares most buckets
with others: of a text and its edited copies that is the text itself, which links with all of them.
What stays apart is compared with the rest of its bucket, unless parity bits show that it can't link.
Documents with equal sets are one class from the start. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.graph import components
from smogwatch.llm.storage import cut
from smogwatch.llm.words import hash_words, in_parts, list_array, mix, shingles, text_bytes

BANDS, BAND_SIZE = 32, 8
_PARITY_WORDS = 16
_BINS = BANDS * BAND_SIZE
_EDGES = np.arange(_BINS, dtype="uint64") << np.uint64(64 - _BINS.bit_length() + 1)
# For each bin, all bins in a random order of its own.
_ORDERS = np.argsort(mix(np.arange(_BINS * _BINS)).reshape(_BINS, _BINS), axis=1)
_BAND_SALT = mix(np.arange(BANDS))


def signature(sets: np.ndarray) -> np.ndarray:
    """The densified bins of a document with the sorted distinct shingle hashes ``sets``, at least one."""
    first = np.searchsorted(sets, _EDGES)
    filled = np.diff(first, append=len(sets)) > 0
    source = np.arange(_BINS)
    empty = np.flatnonzero(~filled)
    source[empty] = _ORDERS[empty, np.argmax(filled[_ORDERS[empty]], axis=1)]
    return sets[first[source]]


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One key for each band, different between bands."""
    keys = _BAND_SALT.copy()
    for column in bins.reshape(BANDS, BAND_SIZE).T:
        keys = mix(keys ^ column)
    return keys


def parity(sets: np.ndarray) -> np.ndarray:
    """1,024 bits, each the parity of the number of hashes that fall to it.

    Sets whose bits differ in n places differ in at least n hashes.
    """
    odd = np.bincount((sets & np.uint64(64 * _PARITY_WORDS - 1)).astype("int64"), minlength=64 * _PARITY_WORDS) & 1
    return np.packbits(odd.astype("uint8")).view("uint64")


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    return shingles(*hash_words(*text_bytes(texts)), size)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``n_shingles``, a digest of the whole set, the band keys (none for an empty text) and parity bits."""
    def sign(batches):
        for batch in in_parts(batches):
            sets = _sets(batch["text"], size)
            digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            keys = [band_keys(signature(s)) if len(s) else s for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()),
                 list_array(keys, pa.int64()), list_array([parity(s) for s in sets], pa.int64())],
                ["id", "n_shingles", "digest", "bands", "parity"])

    return docs.mapInArrow(sign, "id long, n_shingles long, digest binary, bands array<long>, parity array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    def sets(batches):
        for batch in in_parts(batches):
            yield pa.RecordBatch.from_arrays([batch["id"], list_array(_sets(batch["text"], size), pa.int64())],
                                             ["id", "items"])

    return docs.join(wanted, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(sets, "id long, items array<long>")


def _confirmed(pairs: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are as similar as asked."""
    of = lambda column: items.select(F.col("id").alias(column), F.col("items").alias(f"{column}_items"))
    shared = F.size(F.array_intersect("a_items", "b_items"))
    union = F.size("a_items") + F.size("b_items") - shared
    return pairs.join(of("b"), "b").join(of("a"), "a").where(100 * shared >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    min_percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    Texts are linked whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent`` hundredths, from about 75 upwards. ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the row that has it. NULL and blank texts link with nothing.
    Rows that repeat an id share a component; rows without an id are kept, in none.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = cut(_signatures(docs, shingle_words))
    classes = signed.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"))
    members = (signed.select("id", "n_shingles", "bands").join(classes.select("id"), "id", "left_semi")
               .dropDuplicates(["id"]))
    buckets = members.select("id", "n_shingles", F.explode("bands").alias("key"))
    several = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = cut(buckets.join(several, "key"))
    items = cut(_full_sets(docs, shared.select("id").distinct(), shingle_words))

    links = cut(_confirmed(_with_hubs(shared, min_percent), items, min_percent))
    placed = shared.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    rest = cut(_unsettled(placed, signed.select("id", "parity").dropDuplicates(["id"]), min_percent))
    if not rest.isEmpty():
        links = links.unionByName(_confirmed(rest, items, min_percent))
    found = components(links).withColumnRenamed("id", "class_id")
    groups = classes.withColumnRenamed("id", "class_id").join(found, "class_id", "left")
    return (signed.select("id", "n_shingles", "digest").join(groups, "digest", "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "class_id", "id")))
            .select(F.col("id").alias(doc_id), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _similar_size(n: Column, other_n: Column, min_percent: int) -> Column:
    return 100 * F.least(n, other_n) >= min_percent * F.greatest(n, other_n)


def _with_hubs(shared: DataFrame, min_percent: int) -> DataFrame:
    """Each bucket's members paired with its hub, the one that meets most others in all its buckets."""
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = shared.join(met, "id").groupBy("key").agg(F.min(F.struct(-F.col("met"), "id", "n_shingles")).alias("hub"))
    similar = _similar_size(F.col("n_shingles"), F.col("hub.n_shingles"), min_percent)
    return (shared.join(hubs, "key").where((F.col("id") != F.col("hub.id")) & similar)
            .select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct())


def _unsettled(placed: DataFrame, bits: DataFrame, min_percent: int) -> DataFrame:
    """Pairs that may link within buckets whose members are still in several components.

    Members outside a bucket's largest component are paired with those of other components. Sets of n and m
    hashes that are similar enough differ in at most (100 - p) / (100 + p) of n + m hashes.
    """
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("parts"))
               .where("parts > 1").select("key", F.col("top.component").alias("largest")))
    mixed = cut(placed.select("key", "id", "n_shingles", "component").join(largest, "key").join(bits, "id"))
    outside, other = mixed.where("component <> largest").alias("a"), mixed.alias("b")
    n, other_n = F.col("a.n_shingles"), F.col("b.n_shingles")
    differ = sum((F.bit_count(F.get("a.parity", F.lit(i)).bitwiseXOR(F.get("b.parity", F.lit(i))))
                  for i in range(_PARITY_WORDS)), F.lit(0))
    possible = (_similar_size(n, other_n, min_percent) & (F.col("a.component") != F.col("b.component"))
                & ((100 + min_percent) * differ <= (100 - min_percent) * (n + other_n)))
    return (outside.join(other, (F.col("a.key") == F.col("b.key")) & possible)
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())
