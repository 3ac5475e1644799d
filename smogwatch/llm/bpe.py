"""Byte-level BPE: whole texts to token ids and back, exactly as merging by rank gives them.

A text is cut at a split pattern, and each piece is encoded on its own. Instead of merging
pairs step by step, an Aho-Corasick automaton (bytes are mapped to Latin-1 characters for it)
finds the longest token at a position. It is tried first, then the shorter ones that it starts
with, and a token may follow another only if merging their joined bytes gives back exactly
those two. A sequence in which all neighbours are compatible is the merge result, and each
token is tried at most once at each position, so the time is linear in the text.

NULL texts encode as empty arrays, and NULL id arrays decode to empty bytes.
"""

from __future__ import annotations

import base64
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No piece crosses from a visible character to white space, so a text may be cut there first and
# each part be remembered. The class lists Unicode's white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PART = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

# Bounds of what one worker remembers: parts, their length, and token pairs.
_MAX_PARTS = 300_000
_MAX_PART_CHARS = 64
_MAX_PAIRS = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Recent(dict):
    """Remembers results for at most ``most`` keys; when half of them are new, those not used since are forgotten."""

    def __init__(self, find, most: int):
        self.find, self.half, self.older = find, most // 2, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.find(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class _Parts(_Recent):
    """Remembers the packed token ids of short parts."""

    def __missing__(self, part: str) -> bytes:
        return super().__missing__(part) if len(part) <= _MAX_PART_CHARS else self.find(part)


class BytePairCoder:
    """Encodes texts and decodes ids; broadcast once, each worker keeps one with its memory."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, reachable: list[bytes] | None = None):
        self.ranks, self.pattern = ranks, pattern
        # A token that merging its own bytes doesn't give occurs only as a whole piece.
        self.reachable = reachable or [token for token, rank in ranks.items() if self._merge(token) == [rank]]
        self.split = regex.compile(pattern).findall
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(self.bytes_of.get, range(max(self.bytes_of) + 1)), pa.large_binary())
        self.automaton = ahocorasick.Automaton()
        for token in self.reachable:
            self.automaton.add_word(token.decode("latin-1"), ranks[token])
        self.automaton.make_automaton()
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(map(len, self.reachable))
        # For each token the longest one that it starts with, None for single bytes.
        known = set(self.reachable)
        self.shorter = {ranks[token]: next((ranks[token[:end]] for end in range(len(token) - 1, 0, -1) if token[:end] in known), None)
                        for token in self.reachable}
        self.may_follow = _Recent(self._survive, _MAX_PAIRS)
        self.parts = _Parts(self._encode_part, _MAX_PARTS)

    def __reduce__(self):
        return BytePairCoder, (self.ranks, self.pattern, self.reachable)

    def _merge(self, data: bytes) -> list[int]:
        """The definition: join the neighbours of lowest rank, leftmost first, until none can be joined."""
        never = len(self.ranks)
        joined = lambda at: self.ranks.get(pieces[at] + pieces[at + 1], never)
        pieces = [data[i:i + 1] for i in range(len(data))]
        ranks = [joined(at) for at in range(len(pieces) - 1)]
        while ranks and (lowest := min(ranks)) < never:
            at = ranks.index(lowest)
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
            del ranks[at]
            for i in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[i] = joined(i)
        return [self.ranks[piece] for piece in pieces]

    def _survive(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens may stand side by side: merging their joined bytes gives back these two."""
        left, right = pair
        return self._merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]

    def _encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text = piece.decode("latin-1")
        size, shorter, may_follow = self.size, self.shorter, self.may_follow
        path: list[int] = []
        untried: dict[int, int | None] = {}  # where tokens were taken already, the longest of the others
        at = 0
        while at < len(text):
            if at in untried:
                token = untried[at]
            else:
                token = next(self.automaton.iter_long(text[at:at + self.longest]))[1]
            while token is not None and path and not may_follow[path[-1], token]:
                token = shorter[token]
            if token is None:
                untried[at] = None
                at -= size[path.pop()]
            else:
                untried[at] = shorter[token]
                path.append(token)
                at += size[token]
        return path

    def _encode_part(self, part: str) -> bytes:
        ids = [i for piece in self.split(part) for i in self._encode_piece(piece.encode())]
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self._packed(text), dtype="<i4")

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, packed into one buffer as they come, so that a batch is held only once."""
        packed, ends = bytearray(), np.zeros(len(texts) + 1, "int32")
        for at, text in enumerate(texts, 1):
            packed += self._packed(text.as_py() or "")
            ends[at] = len(packed) // 4
        return pa.ListArray.from_arrays(ends, pa.Array.from_buffers(pa.int32(), len(packed) // 4, [None, pa.py_buffer(packed)]))

    def _packed(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, _PART.findall(text)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids, all looked up at once; they then lie one after another."""
        found = self.tokens.take(ids.flatten())
        if found.null_count:
            raise ValueError("some ids are not in the vocabulary")
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ends = np.frombuffer(found.buffers()[1], "int64", len(found) + 1, 8 * found.offset)[np.cumsum([0, *sizes])]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), found.buffers()[2]]).cast(pa.binary())


class ByteBPE:
    """Columns of token ids and of decoded bytes, by one vocabulary.

    The vocabulary is read on the driver and broadcast: its size is fixed by its file.
    """

    def __init__(self, spark, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        coder = spark.sparkContext.broadcast(BytePairCoder(ranks, pattern))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return coder.value.encode_all(texts)

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            return coder.value.decode(ids)

        @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode.func(texts)
            return pa.StructArray.from_arrays([ids, coder.value.decode(ids)], ["ids", "decoded"])

        # Else a query that uses both the ids and what they decode to would encode each text for either.
        self._encode, self._decode, self._round_trip = encode.asNondeterministic(), decode, round_trip.asNondeterministic()

    def encode(self, text: Column) -> Column:
        """The token ids of each text, as ``array<int>``."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the token ids stand for."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """The token ids of each text and the bytes that they decode to, as a struct of ``ids`` and ``decoded``.

        One Python worker does both, where ``decode`` of a column of ``encode`` would take two with a vocabulary each.
        """
        return self._round_trip(text)


def with_token_ids(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """All rows and columns of ``docs`` and the token ids of the text, in place of any column named ``ids``."""
    return docs.withColumn(ids, ByteBPE(docs.sparkSession, ranks).encode(F.col(text)))
