"""Language-model scores of whole texts.

The model interpolates word pairs with single words. Its trie has two levels.
The first holds the vocabulary and its counts. The second holds, for every word
as a context, the words seen after it: a monotone sequence of pointers marks
each context's range, and the followers and their quantised probabilities lie
in one sequence that grows from context to context. Both sequences are in
Elias-Fano form, a few bits an entry, in files that tasks map into memory. A
follower is found by successor search within its context's range. The trie is
cut into tiles by context and by follower, so that frequent words spread out.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failure_analytics.llm.common import new_shared_folder, written
from failure_analytics.llm.shared_index import SharedIndex, load_array, save_array

TILE_TOKENS = 8_000_000


def _key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


END = _key(b" ")  # no word is a space


class EliasFano:
    """A non-decreasing sequence: low bytes as they are, high parts in unary in a bitmap."""

    def __init__(self, arrays: dict[str, np.ndarray], width: int):
        self.width = width
        self.low, self.bits, self.ones, self.zeros = (arrays[n] for n in ("low", "bits", "ones", "zeros"))

    @staticmethod
    def encode(values: np.ndarray) -> tuple[dict[str, np.ndarray], int]:
        top = int(values[-1]) if len(values) else 0
        width = next(w for w in (0, 1, 2, 4, 8) if w == 8 or top >> (8 * w) <= 2 * len(values))
        low = values.astype(f"<u{width}") if width else np.zeros(0, "u1")
        high = values >> (8 * width) if width < 8 else np.zeros(len(values), "int64")
        size = int(high[-1] if len(high) else 0) + len(values) + 2
        marks = np.zeros(-(-size // 64) * 64, bool)
        marks[high + np.arange(len(values))] = True
        bits = np.packbits(marks, bitorder="little").view("<u8")
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype="int64")))
        return {"low": low, "bits": bits, "ones": ones, "zeros": 64 * np.arange(len(ones)) - ones}, width

    def _select(self, rank: np.ndarray, counts: np.ndarray, flip: bool) -> np.ndarray:
        """Position of the one (or zero) with this rank, from 0."""
        word = np.searchsorted(counts, rank, side="right") - 1
        bits, rest = self.bits[word], rank - counts[word]
        bits = ~bits if flip else bits
        place = 64 * word
        for half in (32, 16, 8, 4, 2, 1):
            lower = bits & np.uint64((1 << half) - 1)
            n = np.bitwise_count(lower)
            upper = rest >= n
            rest = rest - np.where(upper, n, 0)
            bits = np.where(upper, bits >> np.uint64(half), lower)
            place = place + np.where(upper, half, 0)
        return place

    def get(self, index: np.ndarray) -> np.ndarray:
        high = self._select(index, self.ones, False) - index
        return (high << (8 * self.width)) + self.low[index] if self.width else high

    def find(self, values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Index of each value between ``start`` and ``stop``, or -1."""
        high = values >> (8 * self.width)
        known = high < self.zeros[-1]
        high = np.where(known, high, 1)
        # Entries with this high part lie between two zeros of the bitmap.
        first = np.where(high > 0, self._select(np.maximum(high - 1, 0), self.zeros, True) - high + 1, 0)
        a = np.maximum(first, start)
        end = b = np.minimum(self._select(high, self.zeros, True) - high, stop)
        if not self.width:
            return np.where(known & (a < b), a, -1)
        wanted = values & ((1 << (8 * self.width)) - 1)
        last = len(self.low) - 1
        while (open_ := a < b).any():
            middle = (a + b) // 2
            below = open_ & (self.low[np.minimum(middle, last)] < wanted)
            a, b = np.where(below, middle + 1, a), np.where(open_ & ~below, middle, b)
        return np.where(known & (a < end) & (self.low[np.minimum(a, last)] == wanted), a, -1)


class Tile:
    """Contexts from ``context`` on and their followers from ``follower`` on, ``span`` ids of each."""

    def __init__(self, about: dict):
        self.about = about
        load = lambda name: {k: load_array(*v) for k, v in about[name].items()}
        self.pointers = EliasFano(load("pointers"), about["pointer_width"])
        self.followers = EliasFano(load("followers"), about["follower_width"])
        self.codes, self.levels = load_array(*about["codes"]), load_array(*about["levels"])

    @staticmethod
    def save(folder: str, context: int, follower: int, span: int, pairs: np.ndarray, probability: np.ndarray) -> dict:
        """``pairs``: sorted (context - first context) * span + follower - first follower."""
        pointers, pointer_width = EliasFano.encode(np.searchsorted(pairs, np.arange(span + 1) * span))
        followers, follower_width = EliasFano.encode(pairs)
        # 256 evenly spaced levels: no logarithm is off by more than half a step.
        logs = np.log10(probability)
        levels = np.linspace(logs.min(), logs.max(), 256)
        codes = np.rint((logs - levels[0]) * (255 / max(levels[-1] - levels[0], 1e-9))).astype("u1")
        store = lambda name, x: (save_array(folder, name, x), x.dtype.str)
        return {
            "context": context, "follower": follower, "span": span,
            "pointers": {k: store("pointers", v) for k, v in pointers.items()}, "pointer_width": pointer_width,
            "followers": {k: store("followers", v) for k, v in followers.items()}, "follower_width": follower_width,
            "codes": store("codes", codes), "levels": store("levels", levels),
        }

    def log_probability(self, context: np.ndarray, follower: np.ndarray) -> np.ndarray:
        """log10 of the pair's probability, NaN for pairs not seen."""
        context = context - self.about["context"]
        start, stop = self.pointers.get(context), self.pointers.get(context + 1)
        at = self.followers.find(context * self.about["span"] + follower - self.about["follower"], start, stop)
        return np.where(at >= 0, self.levels[self.codes[np.maximum(at, 0)]], np.nan)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of some texts, each text's end included, and where each text begins."""
    keys, starts = [], []
    for text in texts:
        starts.append(len(keys))
        keys += map(_key, (text or "").encode().lower().split())
        keys.append(END)
    return np.array(keys, "u8").view("i8"), np.array(starts, "int64")


@dataclass
class Model:
    """Counts of single words, and the tiles of the pair level by number."""

    words: SharedIndex
    n_tokens: int
    n_words: int
    grid: int
    tiles: dict[int, str]
    weight: float

    @property
    def span(self) -> int:
        return self.n_words // self.grid + 1

    def single(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.1) / (self.n_tokens + 0.1 * (self.n_words + 1))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unique, back = np.unique(keys, return_inverse=True)
        rank, count = self.words.locate(unique)
        return rank[back], count[back]

    def contexts(self, rank: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """What stands before each token; a text follows an end."""
        before = np.roll(rank, 1)
        before[starts] = rank[-1]  # the last token of any batch is an end
        return before

    def tile(self, context: np.ndarray, follower: np.ndarray) -> np.ndarray:
        return context // self.span * self.grid + follower // self.span


def _batches(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            yield part, *tokens(part.column("text").to_pylist())


def train(docs: DataFrame, weight: float = 0.3, tile_tokens: int = TILE_TOKENS) -> Model:
    """Learn from every whole ``text``. ``weight`` is the share of pairs in the interpolation."""

    def count(batches):
        for _, keys, _ in _batches(batches):
            key, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": key, "n": n})

    texts = docs.select("text")
    counted = written(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("value")), "words")
    n_tokens, n_words = counted.agg(F.coalesce(F.sum("value"), F.lit(0)), F.count("*")).first()
    grid = int(np.ceil(np.sqrt(n_tokens / tile_tokens))) or 1
    model = Model(SharedIndex.write(counted, "words"), n_tokens, n_words, grid, {}, weight)
    folder = new_shared_folder(docs.sparkSession, "word-pairs")

    def pair(batches):
        for _, keys, starts in _batches(batches):
            rank, _ = model.look_up(keys)
            context = model.contexts(rank, starts)
            inside = context % model.span * model.span + rank % model.span
            tile = model.tile(context, rank)
            order = np.lexsort((inside, tile))
            tile, inside = tile[order], inside[order]
            new = np.flatnonzero(np.append(True, (tile[1:] != tile[:-1]) | (inside[1:] != inside[:-1])))
            tile, inside, n = tile[new], inside[new], np.diff(np.append(new, len(order))).astype("<u4")
            cuts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])).tolist()
            ends = [*cuts[1:], len(tile)]
            yield pa.RecordBatch.from_pydict(
                {
                    "tile": tile[cuts],
                    "pairs": pa.array([inside[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                    "n": pa.array([n[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                }
            )

    def build(keys, table):
        tile = keys[0].as_py()
        pairs = np.frombuffer(b"".join(table["pairs"].to_pylist()), "<i8")
        n = np.frombuffer(b"".join(table["n"].to_pylist()), "<u4")
        order = np.argsort(pairs, kind="stable")
        pairs, n = pairs[order], n[order]
        new = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        pairs, n = pairs[new], np.add.reduceat(n.astype("int64"), new)
        first, after = (x * model.span for x in divmod(tile, model.grid))
        of_context = model.words.value_at(first + pairs // model.span)
        of_word = model.words.value_at(after + pairs % model.span)
        probability = weight * n / of_context + (1 - weight) * model.single(of_word)
        about = Tile.save(folder, first, after, model.span, pairs, probability)
        return pa.table({"tile": [tile], "about": [json.dumps(about)]})

    tiles = texts.mapInArrow(pair, "tile long, pairs binary, n binary").groupBy("tile").applyInArrow(build, "tile long, about string")
    model.tiles = {r["tile"]: r["about"] for r in written(tiles, "tiles").collect()}  # where the files are
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` (single words only) and ``score`` (the model), both log10.

    A null text counts as empty and holds only its end. Other columns but
    ``text`` are kept; those with the names of results are replaced.
    """
    results = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    kept = docs.drop(*results)
    names = [n for n in kept.columns if n != "text"]
    schema = kept.drop("text").withColumns({n: F.lit(0).cast(t) for n, t in results.items()}).schema

    def convert(batches):
        opened: dict[int, Tile] = {}
        for part, keys, starts in _batches(batches):
            rank, count = model.look_up(keys)
            context = model.contexts(rank, starts)
            single = np.log10(model.single(count))
            # After a context never seen, a word has its own probability; else its share of what pairs leave.
            logs = np.where(context >= 0, single + np.log10(1 - model.weight), single)
            both = np.flatnonzero((context >= 0) & (rank >= 0))
            tile = model.tile(context[both], rank[both])
            for number in np.unique(tile).tolist():
                if number in model.tiles:
                    if number not in opened:
                        opened[number] = Tile(json.loads(model.tiles[number]))
                    at = both[tile == number]
                    seen = opened[number].log_probability(context[at], rank[at])
                    logs[at] = np.where(np.isnan(seen), logs[at], seen)
            sums = {
                "n_tokens": np.diff(np.append(starts, len(keys))),
                "n_known": np.add.reduceat((count > 0).astype("int64"), starts),
                "base_score": np.add.reduceat(single, starts),
                "score": np.add.reduceat(logs, starts),
            }
            yield pa.RecordBatch.from_pydict({n: part.column(n) for n in names} | {n: pa.array(v) for n, v in sums.items()})

    return kept.mapInArrow(convert, schema)
