"""Removing lines that are nearly equal to an earlier line, by an exact set-similarity join.

A line is the set of its words, A-Z taken as a-z. Two lines match with a Jaccard similarity of at
least ``SIMILARITY``; then they share one of their rarest words: of n words, n - ceil(0.8 n) + 1 are
enough to look at (prefix filter). Pairs are dropped early if their lengths, or the words left after
the shared one, can't give the similarity (length and positional filters). The rest is verified on the
full sets. Before that, each word flips one of 128 bits: two sets differ in at least as many words as in bits.
Rarity is a count over all lines in 2^22 hashed cells; any fixed order gives the same matches.

Most lines resemble no other, so lines without a possible partner are left out first. Only for the rest are word
sets fetched, by a table of bits that says which lines to take from the texts where they lie.

A line goes if an earlier one matches it, in the order of document id and line, removed or not. It is
first compared with the earliest line that shares a rare word, and only those that this doesn't settle
with all others, so a group of n alike lines takes about n comparisons.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.storage import cut
from smogwatch.llm.words import hash_words, in_parts, list_array, mix, text_bytes

SIMILARITY = (4, 5)
_CELL_BITS = 22
_BLOCK = 1 << 16  # cells whose counts are dealt out together, so that a cell's number in it takes two bytes
_LINE_BITS = 20  # up to 2^20 lines are sorted at once, so that a line's number fits above its words' codes
_LINE = "doc_id long, line int, h1 long, h2 long, n int, bits0 long, bits1 long, prefix array<int>"
_SPOT_BITS = 26  # of the table of lines whose word sets are wanted: 8 MB


def _word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each hashed cell occur in all texts: a table of fixed size.

    The counts of a block of cells make one row, as a row for each cell would take longer than counting.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << _CELL_BITS, "int64")
        for part in in_parts(batches):
            hashes, _ = hash_words(*text_bytes(part["text"]))
            np.add.at(cells, (hashes >> np.uint64(64 - _CELL_BITS)).astype("int64"), 1)
        yield from rows(enumerate(cells.reshape(-1, _BLOCK)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, used, n in unpacked(batch):
                sums.setdefault(block, np.zeros(_BLOCK, "int64"))[used] += n
        yield from rows(sums.items())

    def rows(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for block, cells in blocks:
            used = np.flatnonzero(cells)
            if len(used):
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([used.astype("uint16").tobytes()]),
                                                  pa.array([cells[used].tobytes()])], ["block", "cells", "n"])

    def unpacked(table: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for block, used, n in zip(*(table[c].to_pylist() for c in ("block", "cells", "n"))):
            yield block, np.frombuffer(used, "uint16"), np.frombuffer(n, "int64")

    kind = "block int, cells binary, n binary"
    counts = np.zeros(((1 << _CELL_BITS) // _BLOCK, _BLOCK), "int64")
    for block, used, n in unpacked(docs.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).toArrow()):
        counts[block, used] += n
    return counts.reshape(-1)


def _rarity(counts: np.ndarray) -> np.ndarray:
    """Classes 0 (occurs once) to 255, by the logarithm of the count."""
    return np.where(counts <= 1, 0, np.minimum(255, 1 + 6 * np.log2(np.maximum(counts, 1)))).astype("uint8")


def _line_starts(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where lines start, with the end, and each line's text and number in it."""
    lines = np.unique(np.concatenate([starts, np.flatnonzero(raw == 10) + 1]))
    text = np.searchsorted(starts, lines[:-1], "right") - 1
    return lines, text, np.arange(len(lines) - 1) - np.searchsorted(lines, starts)[text]


def _describe(ids: pa.Array, texts: pa.Array, rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each line with words: its place, two hashes of its word set, the set's size, bits and prefix."""
    raw, starts = text_bytes(texts)
    lines, text, number = _line_starts(raw, starts)
    hashes, firsts = hash_words(raw, lines)
    for at in range(0, len(text), 1 << _LINE_BITS):
        part = slice(at, at + (1 << _LINE_BITS))
        ends = firsts[at:part.stop + 1]
        yield _describe_lines(ids, text[part], number[part], hashes[ends[0]:ends[-1]], np.diff(ends), rarity)


def _describe_lines(ids: pa.Array, text: np.ndarray, number: np.ndarray, hashes: np.ndarray, n_words: np.ndarray,
                    rarity: np.ndarray) -> pa.RecordBatch:
    """The rows of at most 2^20 lines, given each one's text, number in it and count of ``hashes``.

    Words are ordered by rarity and hash. A prefix entry is 32 bits of the hash.
    """
    line = np.repeat(np.arange(len(n_words), dtype="uint64"), n_words)
    code = rarity[(hashes >> np.uint64(64 - _CELL_BITS)).astype("int64")].astype("uint64") << np.uint64(36)
    order = line << np.uint64(44) | code | hashes >> np.uint64(28)
    order.sort()
    order = order[np.diff(order, prepend=~order[:1]) != 0]
    line, code = (order >> np.uint64(44)).astype("int64"), order & np.uint64((1 << 44) - 1)
    begins = np.flatnonzero(np.diff(line, prepend=-1))
    used, sizes = line[begins], np.diff(begins, append=len(line))
    place = np.arange(len(order)) - np.repeat(begins, sizes)
    size = np.repeat(sizes, sizes)
    # Unique words have no partner, and sets of up to three words only equal ones.
    entry = (place <= size - -(-SIMILARITY[0] * size // SIMILARITY[1])) & (code >> np.uint64(36) > 0) & (size > 3)
    ends = np.concatenate([[0], np.cumsum(entry)])[np.concatenate([begins, [len(order)]]).astype("int64")]
    words = code[entry].astype("uint32").view("int32")
    bit = np.uint64(1) << (code & np.uint64(63))
    lane = (code >> np.uint64(6) & np.uint64(1)).astype(bool)
    bits = [np.bitwise_xor.reduceat(np.where(lane == side, bit, np.uint64(0)), begins) if len(begins) else code for side in (False, True)]
    sums = [np.add.reduceat(mix(code ^ np.uint64(salt)), begins) if len(begins) else code for salt in (0, 1 << 60)]
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(text[used])), pa.array(number[used].astype("int32")), *[pa.array(s.view("int64")) for s in sums],
         pa.array(sizes.astype("int32")), *[pa.array(b.view("int64")) for b in bits],
         pa.ListArray.from_arrays(pa.array(ends.astype("int32")), pa.array(words))],
        ["doc_id", "line", "h1", "h2", "n", "bits0", "bits1", "prefix"])


def _described(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            yield from _describe(part["doc_id"], part["text"], shared.value)

    return docs.mapInArrow(describe, _LINE)


def _entries(classes: DataFrame) -> DataFrame:
    """A row for each prefix entry, packed into few bytes as all of them are dealt out by word.

    ``entry`` holds the word above its place in the ordered line, and ``spot`` the line's number above the size of its set.
    The prefix lacks unique words, which come first, so places are counted from its end.
    """
    alike, of = SIMILARITY
    spot = F.shiftleft(F.col("at.line").cast("long"), 32) + F.col("n")
    skipped = F.col("n") + 1 - F.ceil(alike * F.col("n") / of) - F.size("prefix")
    unfolded = classes.select("at.doc_id", spot.alias("spot"), "bits0", "bits1", skipped.alias("skipped"), F.posexplode("prefix"))
    entry = F.shiftleft(F.col("col").cast("long"), 16) + F.least(F.col("skipped") + F.col("pos"), F.lit(0xFFFF))
    return unfolded.select("doc_id", "spot", "bits0", "bits1", entry.alias("entry"))


def _word(entry: str) -> Column:
    return F.shiftright(entry, 16)


def _at(side: str) -> Column:
    return F.struct(F.col(f"{side}.doc_id").alias("doc_id"), F.shiftright(f"{side}.spot", 32).cast("int").alias("line"))


def _possible(one: str, other: str) -> Column:
    """Whether two sets that share the word of these entries can be similar, by their lengths, places and bits."""
    alike, of = SIMILARITY
    of_both = lambda name: (F.col(f"{one}.{name}"), F.col(f"{other}.{name}"))
    n, other_n = (spot.bitwiseAND(0x7FFFFFFF) for spot in of_both("spot"))
    place, other_place = (entry.bitwiseAND(0xFFFF) for entry in of_both("entry"))
    rest = F.least(n - place, other_n - other_place)
    differ = sum((F.bit_count(x.bitwiseXOR(y)) for x, y in map(of_both, ("bits0", "bits1"))), F.lit(0))
    # The bits come first, as they rule out most pairs.
    return (((alike + of) * differ <= (of - alike) * (n + other_n)) & (of * F.least(n, other_n) >= alike * F.greatest(n, other_n))
            & ((alike + of) * rest >= alike * (n + other_n)))


def _spots(doc_id: np.ndarray, line: np.ndarray) -> np.ndarray:
    return (mix(mix(doc_id.astype("int64").view("uint64")) + line.astype("uint64")) >> np.uint64(64 - _SPOT_BITS)).astype("int64")


def _spot_table(wanted: DataFrame) -> np.ndarray:
    """A table of fixed size that has a bit for each of the lines ``(doc_id, line)``; others may share it."""
    def spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_spots(batch["doc_id"].to_numpy(), batch["line"].to_numpy()))], ["spot"])

    found = (wanted.select("doc_id", "line").mapInArrow(spots, "spot long").groupBy(F.shiftright("spot", 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(spot & 63 AS INT)))").alias("bits")).toArrow())
    table = np.zeros(1 << (_SPOT_BITS - 6), "int64")
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table.view("uint64")


def _word_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(at, items)``: the word sets of the ``wanted`` lines, and of a few others."""
    table = docs.sparkSession.sparkContext.broadcast(_spot_table(wanted))

    def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            raw, starts = text_bytes(part["text"])
            lines, text, number = _line_starts(raw, starts)
            ids = part["doc_id"].to_numpy()[text]
            spots = _spots(ids, number)
            taken = np.flatnonzero(table.value[spots >> 6] >> (spots & 63).astype("uint64") & np.uint64(1))
            if not len(taken):
                continue
            firsts = np.cumsum([0, *(lines[taken + 1] - lines[taken])])
            hashes, ends = hash_words(np.concatenate([raw[lines[i]:lines[i + 1]] for i in taken]), firsts)
            at = pa.StructArray.from_arrays([pa.array(ids[taken]), pa.array(number[taken].astype("int32"))], ["doc_id", "line"])
            items = list_array([np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([at, items], ["at", "items"])

    return docs.mapInArrow(word_sets, "at struct<doc_id: long, line: int>, items array<long>")


def _matched(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``later`` lines of those pairs ``(later, earlier)`` whose full word sets are similar."""
    of = lambda column: sets.select(F.col("at").alias(column), F.col("items").alias(f"{column}_items"))
    shared = F.size(F.array_intersect("later_items", "earlier_items"))
    union = F.size("later_items") + F.size("earlier_items") - shared
    return (pairs.join(of("later"), "later").join(of("earlier"), "earlier")
            .where(SIMILARITY[1] * shared >= SIMILARITY[0] * union).select("later").distinct())


def _near_lines(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, line)`` of those lines of ``classes`` that an earlier one matches without being equal."""
    every = _entries(classes)
    differ = (F.col("one.doc_id") != F.col("other.doc_id")) | (F.col("one.spot") != F.col("other.spot"))
    partner = (_word("one.entry") == _word("other.entry")) & _possible("one", "other") & differ
    entries = cut(every.alias("one").join(every.alias("other"), partner, "left_semi"))
    sets = cut(_word_sets(docs, entries.select("doc_id", F.shiftright("spot", 32).alias("line"))).dropDuplicates(["at"]))

    in_order = _possible("later", "earlier") & (_at("later") > _at("earlier"))
    hubs = (entries.groupBy(_word("entry").alias("word"))
            .agg(F.min(F.struct("doc_id", "spot", "bits0", "bits1", "entry")).alias("earlier")))
    first_try = cut(entries.alias("later").join(hubs, _word("later.entry") == F.col("word")).where(in_order)
                    .groupBy(_at("later").alias("later")).agg(F.min(_at("earlier")).alias("earlier")))
    settled = cut(_matched(first_try, sets))
    still_open = entries.alias("later").join(settled.select(F.col("later").alias("done")), _at("later") == F.col("done"), "left_anti")
    others = cut(still_open.join(entries.alias("earlier"), _word("later.entry") == _word("earlier.entry"))
                 .where(in_order).select(_at("later").alias("later"), _at("earlier").alias("earlier"))
                 .distinct().join(first_try, ["later", "earlier"], "left_anti"))
    return settled.unionByName(_matched(others, sets)).select("later.*")


def _classes(lines: DataFrame) -> DataFrame:
    """``(h1, h2, rows, at, n, bits0, bits1, prefix)``: each word set with the first of its lines and their count.

    A set's columns are the same on all its lines, so they can be grouped by. A line's place is taken as one number, since
    the least struct would be found by sorting.
    """
    above = F.lit(1 << 31)  # any line's number
    place = F.col("doc_id").cast("decimal(20,0)") * above + F.col("line")
    first_line = F.col("place") - F.col("doc_id").cast("decimal(20,0)") * above
    return (lines.groupBy("h1", "h2", "n", "bits0", "bits1", "prefix")
            .agg(F.min("doc_id").alias("doc_id"), F.min(place).alias("place"), F.count(F.lit(1)).alias("rows"))
            .select("h1", "h2", "rows", F.struct("doc_id", first_line.cast("int").alias("line")).alias("at"), "n", "bits0", "bits1", "prefix"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, lines)``: the numbers of each document's lines that an earlier line matches."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    lines = cut(_described(docs, _rarity(_word_counts(docs))))
    at = F.struct("doc_id", "line")
    classes = cut(_classes(lines))
    several = classes.where("rows > 1").select("h1", "h2", "at")
    equal = lines.select("doc_id", "line", "h1", "h2").join(several, ["h1", "h2"]).where(F.col("at") != at).select("doc_id", "line")
    return (equal.unionByName(_near_lines(classes, docs))
            .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))  # at most a document's lines


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without lines that match an earlier one.

    Adds ``n_lines`` and ``n_removed``, in place of columns of these names. Lines without words stay.
    A NULL text stays NULL, and documents without an id stay as they are. Rows that repeat an id are
    taken as the same document.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    found = repeated_lines(docs).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    parts = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_lines"))
    joined = (docs.select(*columns).join(found, F.col("doc_id") == F.col("_id"), "left")
              .withColumn("n_lines", F.coalesce(F.when(F.col("text").isNotNull(), F.size(parts)), F.lit(0)))
              .withColumn("n_removed", F.coalesce(F.size(F.when(F.col("_lines").isNotNull(), F.col("_lines"))), F.lit(0)))
              .withColumn("_left", left))
    # As a lambda's variable the text is split once, not again for each line.
    kept = F.get(F.transform(F.array(parts), lambda p: F.array_join(F.transform("_left", lambda i: F.get(p, i)), "\n")), F.lit(0))
    return joined.withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept)).drop(
        "_id", "_lines", "_left")
