"""Byte-level BPE encoding and decoding of whole texts.

The encoder finds tokens with an Aho-Corasick automaton over the vocabulary,
its bytes mapped to the Latin-1 characters of the same code. It walks a piece
from left to right, takes the longest token at each position, and backs off to
a shorter one whenever the token cannot stand beside its left neighbour.
Two tokens can be neighbours when merging their joined bytes by rank gives back
these two tokens; the answers are memoised. A sequence whose neighbours are all
compatible is exactly what merging by rank produces, and as every position is
given up at most once, the walk takes linear time.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failure_analytics.llm.common import Memo

# The split pattern published with the rank files: contractions, letters,
# numbers and other signs, each with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteBpe:
    """Encoder for one vocabulary. Ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for token, rank in ranks.items():
            if self._merge(token) == [rank]:  # others never result from merging
                self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        # The longest shorter token that each token begins with.
        self.shorter: dict[int, tuple[int, int] | None] = {}
        for token, rank in ranks.items():
            cuts = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((self.automaton.get(t) for c in cuts if (t := c.decode("latin-1")) in self.automaton), None)
        self.compatible = Memo(self._fit, 150_000)  # by left id * 2**32 + right id
        self.pieces = Memo(lambda piece: pack_ids(self.encode_piece(piece.encode())), 150_000)
        self.words = Memo(lambda word: self._encode(" " + word), 100_000)

    def _merge(self, data: bytes) -> list[int]:
        """Merge neighbours of lowest rank first; meant for the bytes of one or two tokens."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _fit(self, pair: int) -> bool:
        left, right = divmod(pair, 1 << 32)
        return self._merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest: list[tuple[int, int] | None] = [None] * len(piece)
        for end, found in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - found[1]] = found  # later ends mean longer tokens
        ids: list[int] = []
        starts: list[int] = []
        at, token, last = 0, longest[0], len(piece)
        fits, shorter = self.compatible, self.shorter
        while True:
            rank, length = token
            end = at + length
            if (end == last or longest[end]) and (not ids or fits[(ids[-1] << 32) + rank]):
                ids.append(rank)
                if end == last:
                    return ids
                starts.append(at)
                at, token = end, longest[end]
                continue
            token = shorter[rank]
            while token is None:  # nothing fits here after the token before: give the place up
                longest[at] = None
                at, token = starts.pop(), shorter[ids.pop()]

    def _encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        # Where words stand apart by one space or line break, no match of the
        # pattern holds parts of two words, so each word's ids can be remembered.
        lines = [line.split() for line in text.split("\n")]
        if not all(lines) or "\n".join(map(" ".join, lines)) != text:
            return self._encode(text)
        packed, end = [], self._encode("\n")
        for first, *rest in lines:
            packed.append(self._encode(first))
            packed += map(self.words.__getitem__, rest)
            packed.append(end)
        return b"".join(packed[:-1])


@lru_cache(maxsize=1)
def encoder(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


@lru_cache(maxsize=1)
def token_bytes(path: str) -> dict[int, bytes]:
    """What each id stands for. Decoding needs no more, and runs in workers of its own."""
    return {rank: token for token, rank in read_ranks(path).items()}


def _append(batch: pa.RecordBatch, name: str, values: Iterable[bytes | None]) -> pa.RecordBatch:
    columns = {n: batch.column(n) for n in batch.schema.names if n != name}
    return pa.RecordBatch.from_pydict(columns | {name: pa.array(values, pa.binary())})


def _with_binary(df: DataFrame, name: str, convert) -> DataFrame:
    kept = df.drop(name)
    schema = kept.withColumn(name, F.lit(b"")).schema
    return df.mapInArrow(lambda batches: (_append(b, name, convert(b)) for b in batches), schema)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the packed token ids of the whole ``text``; a null text counts as empty and has no ids.

    All other columns pass through. An existing column named ``ids`` is replaced.
    """

    def convert(batch: pa.RecordBatch) -> Iterator[bytes]:
        encode = encoder(ranks_path).encode
        return (encode(x.as_py() or "") for x in batch.column(text))

    return _with_binary(docs, ids, convert)


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for (null ids: no bytes)."""

    def convert(batch: pa.RecordBatch) -> Iterator[bytes]:
        token = token_bytes(ranks_path).__getitem__
        return (b"".join(map(token, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in batch.column(ids))

    return _with_binary(docs, decoded, convert)
