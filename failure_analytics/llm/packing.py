"""Packing token sequences of documents into training sequences of fixed length.

Pieces of equal length are interchangeable, so the search for a good packing
needs only the number of pieces of each length: at most ``capacity`` numbers,
however large the corpus. The search is bin completion. It takes the longest
piece left, lists the fillings of the room beside it that no other filling
dominates, and branches over them; a branch ends when its waste shows that it
cannot beat the best packing so far. The first descent takes the best fit at
every step and gives the first such packing. Each filling is used as often as
the counts allow, which keeps the search short. Spark then numbers the pieces
of each length and sends every piece to its place.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failure_analytics.llm.common import written

END_OF_DOCUMENT = 0
REMEMBERED = 150_000  # words whose ids a worker keeps, beside those of one document; twice as many for a time
SIGNS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'  # ASCII signs but the apostrophe, which can begin a token with letters


@lru_cache(maxsize=1)
def _word_ids(path: str):
    """Function from a word's UTF-8 bytes to its packed ids, with the words seen so far remembered."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    merges = tokenizer.model.tokenize
    memo: dict[bytes, bytes] = {}
    before: dict[bytes, bytes] = {}  # what the memo held when it was last full

    def only_letters(word: bytes) -> bool:
        return word.isalpha() or not word.isascii() and word.decode().lower().isalpha()

    def parted(words: list[bytes], ids: list[int], stops: list[int]) -> dict[bytes, bytes]:
        packed = np.array(ids, "<u4").tobytes()
        return {w: packed[4 * a : 4 * b] for w, a, b in zip(words, [0, *stops], stops)}

    def encode(words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words of any kind, each by the shortest way that gives the tokenizer's own result.

        Lower-case ASCII letters go straight to the merges, as the tokenizer would pass them on
        unchanged. Other words of letters are encoded as one text and parted at word ends.
        """
        plain = [w for w in words if w.isalpha()]
        ids, stops = [], []
        for word in plain:
            ids += [token.id for token in merges(word.decode())]
            stops.append(len(ids))
        codes = parted(plain, ids, stops)
        letters = [w for w in words if w not in codes and only_letters(w)]
        ids = tokenizer.encode_batch_fast([b" ".join(letters).decode()], add_special_tokens=False)[0].ids
        stops = (np.flatnonzero(ends_word[np.array(ids, "int64")]) + 1).tolist()
        if len(stops) == len(letters):
            codes |= parted(letters, ids, stops)
        others = [w for w in words if w not in codes]
        found = tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        return codes | {w: np.array(code.ids, "<u4").tobytes() for w, code in zip(others, found)}

    def learn(words: set[bytes]):
        """Remember the ids of new words. Signs after a last letter are tokens of their own."""
        parts = {}
        for word in words:
            stem = word.rstrip(SIGNS)
            if stem != word and only_letters(stem[-1:] if stem.isascii() else stem):
                parts[word] = stem, word[len(stem) :]
        wanted = words.difference(parts).union(*parts.values())
        memo.update(encode(list(wanted.difference(memo))))
        memo.update({word: memo[stem] + memo[signs] for word, (stem, signs) in parts.items()})

    def ids(words: list[bytes]) -> bytes:
        nonlocal before
        new = set(words).difference(memo)
        if new and len(memo) > REMEMBERED:
            before = dict(memo)
            memo.clear()
            new = set(words)
        if new:
            memo.update({word: before[word] for word in new if word in before})
            learn(new.difference(memo))
        return b"".join(map(memo.__getitem__, words))

    return ids


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Token ids of every whole text, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (packed little-endian unsigned 32-bit).
    Each document ends with id 0; a null text counts as empty and is this id
    alone. The vocabulary drops white space, so each word is encoded once and remembered.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def convert(batches):
        encode = _word_ids(tokenizer_path)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for row in range(batch.num_rows):
                packed = encode((batch.column(1)[row].as_py() or "").encode().lower().split()) + end
                cuts = range(0, len(packed), 4 * capacity)
                pieces = [packed[c : c + 4 * capacity] for c in cuts]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([batch.column(0)[row].as_py()] * len(pieces), batch.schema.field(0).type),
                        "piece": pa.array(range(len(pieces)), pa.int32()),
                        "start": pa.array([c // 4 for c in cuts], pa.int64()),
                        "length": pa.array([len(p) // 4 for p in pieces], pa.int64()),
                        "ids": pa.array(pieces, pa.binary()),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(
        convert, f"doc_id {key}, piece int, start long, length long, ids binary"
    )


Runs = tuple[tuple[int, int], ...]  # lengths in a bin, each with how many pieces have it


def _size(runs: Runs) -> int:
    return sum(n * count for n, count in runs)


class BinCompletion:
    """Search for a packing of ``counts[length]`` pieces into few bins of ``capacity``.

    ``nodes`` bounds the fillings that the search tries in all, ``width`` those
    listed for one bin. Every piece is always packed, whatever the bounds.
    """

    def __init__(self, counts: dict[int, int], capacity: int, nodes: int = 5_000, width: int = 8):
        self.capacity, self.nodes, self.width = capacity, nodes, width
        self.left = {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.left)
        self.total = sum(n * c for n, c in counts.items())

    def lower_bound(self) -> int:
        """No packing has fewer bins: pieces over ``capacity - k`` share a bin with none of ``k`` or more."""
        best = -(-self.total // self.capacity)
        sizes = np.array(self.lengths or [0])
        counts = np.array([self.left[n] for n in self.lengths] or [0])
        for k in sizes[sizes * 2 <= self.capacity]:
            alone = counts[sizes > self.capacity - k].sum()
            half = (sizes * 2 > self.capacity) & (sizes <= self.capacity - k)
            small = (sizes >= k) & (sizes * 2 <= self.capacity)
            room = counts[half].sum() * self.capacity - (sizes * counts)[half].sum()
            best = max(best, alone + counts[half].sum() + max(0, -(-((sizes * counts)[small].sum() - room) // self.capacity)))
        return int(best)

    def _dominated(self, filling: Runs, room: int) -> bool:
        """Whether one unused longer piece could stand for one or two pieces of the filling."""
        used = dict(filling)
        waste = room - _size(filling)
        pairs = [*combinations(used, 2), *((n, n) for n, count in filling if count > 1)]
        for replaced in [(n,) for n in used] + pairs:
            least = sum(replaced) + (len(replaced) == 1)
            at = bisect_left(self.lengths, least)
            upto = bisect_right(self.lengths, sum(replaced) + waste)
            if any(n not in used and self.left[n] for n in self.lengths[at:upto]):
                return True
        return False

    def fillings(self, longest: int) -> list[Runs]:
        """Undominated fillings beside ``longest``, the fullest first. The best fit is always among them."""
        room, found, steps = self.capacity - longest, [], 0
        self.left[longest] -= 1

        def next_run(free: int, below: int) -> tuple[int, int]:
            """Place of the longest length that fits, and how many pieces of it do."""
            at = bisect_right(self.lengths, free, 0, below) - 1
            while at >= 0 and not self.left[self.lengths[at]]:
                at -= 1
            return at, min(self.left[self.lengths[at]], free // self.lengths[at]) if at >= 0 else 0

        todo = [((), room, *next_run(room, len(self.lengths)))]
        while todo and (not found or len(found) < self.width and steps <= 50 * self.width):
            chosen, free, at, count = todo.pop()
            steps += 1
            if at < 0:
                if not found or not self._dominated(chosen, room):
                    found.append(chosen)
                continue
            if count and at:  # later, fewer of this length; of the shortest, fewer would only leave a gap
                todo.append((chosen, free, at, count - 1))
            n = self.lengths[at]
            free -= n * count
            todo.append(((*chosen, (n, count)) if count else chosen, free, *next_run(free, at)))
        self.left[longest] += 1
        return sorted(set(found), key=lambda f: (-_size(f), sum(count for _, count in f), [(-n, -count) for n, count in f]))

    def _take(self, bin_: Runs, times: int):
        for n, count in bin_:
            before = self.left[n]
            self.left[n] = before - times * count
            if not self.left[n]:
                del self.lengths[bisect_left(self.lengths, n)]
            elif not before:
                self.lengths.insert(bisect_left(self.lengths, n), n)

    def _bins(self):
        longest, bins = self.lengths[-1], []
        for filling in map(dict, self.fillings(self.lengths[-1])):
            count = 1 + filling.pop(longest, 0)
            bins.append(((longest, count), *filling.items()))
        return iter(bins)

    def solve(self) -> list[tuple[tuple[int, ...], int]]:
        """Bins as (lengths, how often)."""
        if not self.lengths:
            return []
        bound, best, fewest = self.lower_bound(), None, float("inf")
        path: list[tuple[Runs, int]] = []
        options = [self._bins()]
        bins = waste = tried = 0
        while options and fewest > bound and (best is None or tried < self.nodes):
            if len(path) == len(options):  # back from the branch below
                bin_, times = path.pop()
                self._take(bin_, -times)
                bins, waste = bins - times, waste - times * (self.capacity - _size(bin_))
            bin_ = next(options[-1], None)
            if bin_ is None:
                options.pop()
                continue
            times = min(self.left[n] // count for n, count in bin_)
            self._take(bin_, times)
            path.append((bin_, times))
            bins, waste, tried = bins + times, waste + times * (self.capacity - _size(bin_)), tried + 1
            if not self.lengths:
                if bins < fewest:
                    best, fewest = list(path), bins
            elif waste <= (fewest - 1) * self.capacity - self.total:
                options.append(self._bins())
        return [(tuple(n for n, count in bin_ for _ in range(count)), times) for bin_, times in best]


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length within each task."""
    schema = pieces.withColumns({"packing_block": F.lit(0).cast("long"), "packing_rank": F.lit(0).cast("long")}).schema

    names = pieces.columns

    def convert(batches):
        block, seen = TaskContext.get().partitionId(), np.zeros(1, "int64")
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            if not len(lengths):
                continue
            seen = np.pad(seen, (0, max(0, lengths.max() + 1 - len(seen))))
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            rank = np.empty(len(lengths), "int64")
            rank[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=len(seen))
            columns = {n: batch.column(n) for n in names}
            columns |= {"packing_block": pa.array(np.full(len(lengths), block)), "packing_rank": pa.array(rank)}
            yield pa.RecordBatch.from_pydict(columns)

    return pieces.mapInArrow(convert, schema)


def _places(bins: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """For each length in each bin: length, first rank, first sequence, offset, pieces per sequence."""
    rows, used, sequence = [], {}, 0
    for bin_, times in bins:
        offset = 0
        for n in sorted(set(bin_), reverse=True):
            per = bin_.count(n)
            rows.append((n, used.get(n, 0), sequence, offset, per))
            used[n] = used.get(n, 0) + times * per
            offset += n * per
        sequence += times
    return np.array(sorted(rows), "int64").reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence and a place there.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; all columns
    are kept. Adds ``sequence_id`` and ``offset`` (gapless from 0 in each
    sequence), replacing columns of these names. No rows give no rows.
    """
    rows = written(_numbered(pieces.drop("sequence_id", "offset")), "pack")
    blocks = rows.groupBy("length", "packing_block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("packing_block").rowsBetween(Window.unboundedPreceding, -1)
    first = blocks.select("length", "packing_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    places = _places(BinCompletion(counts, capacity).solve())
    schema = rows.drop("packing_block", "packing_rank").withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}
    ).schema
    names = schema.names[:-2]

    def place(batches):
        keys = (places[:, 0] << 44) + places[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("first").to_numpy() + batch.column("packing_rank").to_numpy()
            _, start, sequence, offset, per = places[np.searchsorted(keys, (length << 44) + rank, side="right") - 1].T
            columns = {n: batch.column(n) for n in names}
            columns |= {
                "sequence_id": pa.array(sequence + (rank - start) // per),
                "offset": pa.array(offset + (rank - start) % per * length),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.join(first, ["length", "packing_block"]).mapInArrow(place, schema)
