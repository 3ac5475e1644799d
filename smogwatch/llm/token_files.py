"""Token ids of a corpus in files that give any token without decoding its neighbours.

Ids are cut into chunks of eight bits. The lowest chunks of all ids lie one after another; a bitmap
says which ids go on, and only those have a chunk on the next level, and so on (directly
addressable codes). Counts of the set bits before each 512 give a token's place on the next level,
so token i is read with one look-up per level.

A table of segments holds whole documents in ascending order of their ids: ``part`` numbers the
files, ``start`` counts the tokens before the segment within its part, ``doc_ids`` and ``ends`` give
the documents and where each ends, and ``levels`` the codes. Spark writes the table, so it may lie
in any store and a failed task leaves nothing behind.
"""

from __future__ import annotations

import os
import re
import struct
from string import punctuation
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_RANK_BITS = 512
_SEGMENT_TOKENS = 1 << 20
_MAX_REMEMBERED = 600_000
_SLICE_BYTES = 8 << 20
_LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"
_SEGMENTS = f"part int, start long, n_tokens long, doc_ids array<long>, ends array<long>, levels array<{_LEVEL}>"


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids."""
    levels, rest = [], ids.astype("uint32")
    while len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), _RANK_BITS), dtype="uint32")
        levels.append({"chunks": (rest & 0xFF).astype("uint8").tobytes(), "more": bits.tobytes(),
                       "ranks": (np.cumsum(ones, dtype="uint32") - ones).tobytes()})
        rest = rest[more] >> 8
    return levels


def token_at(levels: list, i: int) -> int:
    """Token ``i`` of a segment, in time that doesn't depend on its length."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][i] << (8 * depth)
        if not level["more"][i >> 3] >> (i & 7) & 1:
            break
        block = i // _RANK_BITS
        before = int.from_bytes(level["more"][block * _RANK_BITS // 8:i // 8 + 1], "little") & ((1 << i % _RANK_BITS) - 1)
        i = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + before.bit_count()
    return value


def decode_levels(levels: list) -> np.ndarray:
    """All ids of a segment."""
    below = np.empty(0, "uint32")
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], "uint8").astype("uint32")
        more = np.unpackbits(np.frombuffer(level["more"], "uint8"), count=len(ids), bitorder="little").astype(bool)
        ids[more] |= below << 8
        below = ids
    return below


class WordTokenizer:
    """Ids by a tokenizer that drops white space, with those of words remembered.

    Such a tokenizer treats what stands between ASCII spaces on its own, so each is encoded once. If it also parts
    ASCII letters from marks after them, as in ``word,``, these are remembered separately, and letters go straight
    to the tokenizer's model, as there is nothing to split in them.
    """

    def __init__(self, definition: str):
        self.definition, self.known = definition, {"": b""}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        split, normalizer = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        self.model, self.normalize = self.tokenizer.model, normalizer.normalize_str if normalizer else str
        marks = [m for m in punctuation if split and [part for part, _ in split.pre_tokenize_str(f"ab{m}")] == ["ab", m]]
        self.plain = re.compile(f"([A-Za-z]+)([{re.escape(''.join(marks))}]*)" if marks else "(?!)").fullmatch

    def __reduce__(self):
        return WordTokenizer, (self.definition,)

    def _learn(self, words: list[str]) -> None:
        others = []
        for word in words:
            found = self.plain(word)
            if not found:
                others.append(word)
                continue
            letters, marks = found.groups()
            if letters not in self.known:
                self.known[letters] = _packed([token.id for token in self.model.tokenize(self.normalize(letters))])
            if marks:
                if marks not in self.known:
                    self.known[marks] = _packed(self.tokenizer.encode(marks, add_special_tokens=False).ids)
                self.known[word] = self.known[letters] + self.known[marks]
        for start in range(0, len(others), 4096):
            part = others[start:start + 4096]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, (_packed(e.ids) for e in found)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text; None is empty."""
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()).fill_null(""))
        places = words.flatten().dictionary_encode()
        distinct = places.dictionary.to_pylist()
        if len(self.known) > _MAX_REMEMBERED:
            self.known = {"": b""}
        self._learn([word for word in distinct if word not in self.known])
        ids = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(places.indices)
        ends = np.frombuffer(ids.buffers()[1], "int64")[words.offsets.to_numpy()].tolist()
        packed = memoryview(ids.buffers()[2] or b"")
        return [bytes(packed[a:b]) for a, b in zip(ends, ends[1:])]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of a batch with about ``_SLICE_BYTES`` of text at once, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype("int64")
    starts = np.unique(np.cumsum(sizes) // _SLICE_BYTES, return_index=True)[1].tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", parts: int | None = None) -> None:
    """Encode whole texts, add ``end_id`` to each, and write them in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a definition of the tokenizers library whose pre-tokenizer drops white
    space. NULL texts are empty, and documents without an id come first.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as definition:
        shared = spark.sparkContext.broadcast(WordTokenizer(definition.read()))
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, held, names, size = 0, [], [], 0

        def segment():
            ends = np.cumsum([len(h) // 4 for h in held])
            row = {"part": TaskContext.get().partitionId(), "start": start, "n_tokens": int(ends[-1]), "doc_ids": names,
                   "ends": ends.tolist(), "levels": encode_levels(np.frombuffer(b"".join(held), "<u4"))}
            return pa.RecordBatch.from_pylist([row], schema)

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        for batch in batches:
            for rows in _slices(batch):
                for name, ids in zip(rows["id"].to_pylist(), shared.value.encode(rows["text"].to_pylist())):
                    held.append(ids + end)
                    names.append(name)
                    size += len(held[-1]) // 4
                    if size >= _SEGMENT_TOKENS:
                        yield segment()
                        start, held, names, size = start + size, [], [], 0
        if held:
            yield segment()

    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("levels", pa.list_(level))])
    (docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
     .repartitionByRange(parts, "id").sortWithinPartitions("id").mapInArrow(segments, _SEGMENTS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of each document, end token included.

    ``start`` counts the tokens of all documents before it. ``ids`` are packed little-endian
    unsigned 32-bit integers.
    """
    segments = spark.read.schema(_SEGMENTS).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select(F.col("part").alias("_part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1).to_pylist()[0]
                ids = decode_levels(segment["levels"]).astype("<u4")
                ends = np.array(segment["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                names = pa.array(segment["doc_ids"], pa.int64())
                packed = pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(starts + segment["start"] + segment["before"]), pa.array(ends - starts), packed],
                    ["doc_id", "start", "n_tokens", "ids"])

    # One row for each file that was written.
    placed = segments.join(F.broadcast(before), F.col("part") == F.col("_part")).drop("part", "_part")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
