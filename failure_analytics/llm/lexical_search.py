"""Ranked search: the documents that best match the terms of each item.

Documents are reduced to the terms that some item asks for. Within a task they
form a trie: each document is a path through its terms, the most frequent first,
so that documents share the paths of their common terms. A node knows, for each
term below it, the highest count in one document, and the least length measure of
its documents. Together they bound every score below the node. Each item searches
the trie depth first, the most promising child first, and leaves out a node whose
bound is below the item's kth score so far. That score is carried from one trie to
the next.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failure_analytics.llm.common import written

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z are lower-cased.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
LEAF = 128  # documents that are scored at once
TREE_TERMS = 4_000_000  # entries of one trie, which bounds its memory
BLOCK_BYTES = 32 << 20  # text of the items that are searched for in one pass over the documents
NO_ID = (1 << 63) - 1


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def gain(times, measure):
    """What one term adds to a score for each unit of its weight; grows with ``times`` and falls with ``measure``."""
    return 1_000_000_000 * times // (1000 * times + 12 * measure)


class DocumentTree:
    """The trie as ranges of documents that are sorted by their terms.

    ``start`` marks where each document's entries begin in ``held`` (terms by
    falling frequency) and ``times``. Every document has an entry.
    """

    def __init__(self, ids: np.ndarray, measure: np.ndarray, start: np.ndarray, held: np.ndarray, times: np.ndarray):
        path = held.astype(">u4").tobytes()
        order = np.array(sorted(range(len(ids)), key=[path[4 * a : 4 * b] for a, b in zip(start, start[1:])].__getitem__), "int64")
        size = np.diff(start)[order]
        self.start = np.append(0, np.cumsum(size))
        entries = np.repeat(start[:-1][order] - self.start[:-1], size) + np.arange(len(held))
        self.held, times = held[entries].astype("int64"), times[entries].astype("int64")
        self.ids, measure = ids[order], measure[order]
        self.gains = gain(times, np.repeat(measure, size))
        self._grow()
        self._bound(times, measure)

    def _grow(self) -> None:
        """Part each range where the next term of the path changes, until it holds few documents."""
        self.spans, self.children = [(0, len(self.ids))], [[]]
        todo = [(0, 0)]
        while todo:
            node, depth = todo.pop()
            first, last = self.spans[node]
            if last - first <= LEAF:
                continue
            at = self.start[first:last] + depth
            ended = at >= self.start[first + 1 : last + 1]
            if ended.all():  # equal documents
                continue
            here = np.where(ended, -1, self.held[np.minimum(at, len(self.held) - 1)])
            cuts = [*(np.flatnonzero(np.diff(here)) + 1 + first).tolist(), last]
            if len(cuts) == 1:  # one path for all: go on below
                todo.append((node, depth + 1))
                continue
            begin = before = first
            for cut in cuts:  # small neighbours stay together
                if cut - begin > LEAF and before > begin:
                    self._add(node, begin, before)
                    begin = before
                if cut - begin > LEAF:
                    todo.append((self._add(node, begin, cut), depth + 1))
                    begin = cut
                before = cut
            if begin < last:
                self._add(node, begin, last)

    def _add(self, parent: int, first: int, last: int) -> int:
        self.children[parent].append(len(self.spans))
        self.spans.append((first, last))
        self.children.append([])
        return len(self.spans) - 1

    def _bound(self, times: np.ndarray, measure: np.ndarray) -> None:
        """Highest count of each term below each node, listed by term."""
        found: list = [None] * len(self.spans)
        for node in range(len(self.spans) - 1, -1, -1):  # children come after their parents
            if self.children[node]:
                below, most = (np.concatenate(x) for x in zip(*(found[c] for c in self.children[node])))
            else:
                entries = slice(self.start[self.spans[node][0]], self.start[self.spans[node][1]])
                below, most = self.held[entries], times[entries]
            order = np.argsort(below, kind="stable")
            below, most = below[order], most[order]
            new = np.flatnonzero(np.append(True, below[1:] != below[:-1]))
            found[node] = below[new], np.maximum.reduceat(most, new)
        sizes = [len(below) for below, _ in found]
        node = np.repeat(np.arange(len(found)), sizes)
        below, most = (np.concatenate(x) for x in zip(*found))
        least = np.array([measure[a:b].min() for a, b in self.spans])
        order = np.argsort(below, kind="stable")
        self.below, self.node = below[order], node[order]
        self.most = gain(most, least[node])[order]

    def search(self, wanted: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int):
        """``best`` (scores, ids) with the documents of this trie that belong there.

        ``wanted`` are the item's terms, ``weights`` holds a weight for every term.
        """
        bounds = np.zeros(len(self.spans), "int64")
        for term, a, b in zip(wanted, np.searchsorted(self.below, wanted), np.searchsorted(self.below, wanted, "right")):
            bounds[self.node[a:b]] += weights[term] * self.most[a:b]
        bounds = bounds.tolist()
        scores, ids = best
        floor = int(scores[-1]) if len(scores) == k else 1
        open_ = [0]
        while open_:
            node = open_.pop()
            if bounds[node] < floor:
                continue
            if self.children[node]:
                open_ += sorted(self.children[node], key=bounds.__getitem__)
                continue
            first, last = self.spans[node]
            a, b = self.start[first], self.start[last]
            new = np.add.reduceat(weights[self.held[a:b]] * self.gains[a:b], self.start[first:last] - a)
            keep = np.flatnonzero(new >= floor)
            if len(keep):
                scores, ids = np.append(scores, new[keep]), np.append(ids, self.ids[first:last][keep])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
                if len(scores) == k:
                    floor = int(scores[-1])
        return scores, ids


def _restricted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds those of the vocabulary."""

    def convert(batches):
        for batch in batches:
            size, held, times = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                counts = Counter(map(vocabulary.get, found))
                counts.pop(None, 0)
                size.append(len(found))
                held.append(np.fromiter(counts.keys(), "<u4", len(counts)).tobytes())
                times.append(np.fromiter(counts.values(), "<u4", len(counts)).tobytes())
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID)
            rest = pa.array(size, pa.int64()), pa.array(held, pa.binary()), pa.array(times, pa.binary())
            yield pa.RecordBatch.from_arrays([ids, *rest], ["doc_id", "size", "held", "times"])

    return docs.select("doc_id", "text").mapInArrow(convert, "doc_id long, size long, held binary, times binary")


def _statistics(vectors: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each term of the vocabulary."""

    def convert(batches):
        holding = np.zeros(n_terms + 2, "int64")
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            holding[-2:] += np.count_nonzero(sizes), sizes.sum()
            held = np.frombuffer(b"".join(batch.column("held").to_pylist()), "<u4")
            holding += np.bincount(held, minlength=n_terms + 2)
        yield pa.RecordBatch.from_pydict({"term": np.arange(n_terms + 2), "n": holding})

    counted = vectors.mapInArrow(convert, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = np.zeros(n_terms + 2, "int64")
    for row in counted.collect():  # one row for each term of the items
        totals[row["term"]] = row["n"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _trees(batches, rank: np.ndarray, documents: int, all_terms: int) -> Iterator[DocumentTree]:
    """Tries of bounded size over the documents of a task."""
    parts, entries = [], 0
    for batch in batches:
        width = np.array([len(x) // 4 for x in batch.column("held").to_pylist()], "int64")
        keep = width > 0  # others match no item
        if not keep.any():
            continue
        held, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4") for c in ("held", "times"))
        parts.append((batch.column("doc_id").to_numpy()[keep], batch.column("size").to_numpy()[keep], width[keep], held, times))
        entries += len(held)
        if entries >= TREE_TERMS:
            yield _tree(parts, rank, documents, all_terms)
            parts, entries = [], 0
    if parts:
        yield _tree(parts, rank, documents, all_terms)


def _tree(parts: list, rank: np.ndarray, documents: int, all_terms: int) -> DocumentTree:
    ids, size, width, held, times = (np.concatenate(x) for x in zip(*parts))
    held = rank[held]
    order = np.lexsort((held, np.repeat(np.arange(len(ids)), width)))
    measure = 75 + 25 * size * documents // all_terms
    return DocumentTree(ids, measure, np.append(0, np.cumsum(width)), held[order], times[order])


def _search_block(docs: DataFrame, items: list[Counter], k: int) -> DataFrame:
    """The best documents of each task for these items: ``item`` (place in the list), ``doc_id`` and ``score``."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items)))}
    vectors = written(_restricted(docs, vocabulary), "term-vectors")
    documents, all_terms, holding = _statistics(vectors, len(vocabulary))
    order = np.argsort(-holding, kind="stable")
    rank = np.empty(len(order), "int64")
    rank[order] = np.arange(len(order))  # the most frequent term is 0
    weight = np.array([term_weight(documents, n) for n in holding.tolist()], "int64")
    asked = [(np.array([vocabulary[t] for t in item], "int64"), np.array([*item.values()], "int64")) for item in items]
    asked = [(rank[found], weight[found] * times) for found, times in asked]

    def convert(batches):
        best = [(np.empty(0, "int64"), np.empty(0, "int64"))] * len(asked)
        weights = np.zeros(len(rank), "int64")
        for tree in _trees(batches, rank, documents, all_terms):
            for i, (wanted, worth) in enumerate(asked):
                weights[wanted] = worth
                best[i] = tree.search(wanted, weights, best[i], k)
                weights[wanted] = 0
        scores, ids = (np.concatenate(x) for x in zip(*best))
        item = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        yield pa.RecordBatch.from_pydict({"item": item, "doc_id": ids, "score": scores})

    return vectors.mapInArrow(convert, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``, ``items`` has
    ``item_id`` and ``text``; other columns are ignored. A term counts as often
    as the item holds it. Equal scores go by ascending ``doc_id``, null last.
    Null and empty texts have no terms: such documents are never found, and
    such items find none. Repeated documents are documents of their own.
    Repeated items count once; different texts with one ``item_id`` are one item.
    """
    asked = written(items.select("item_id", "text").where("text is not null").distinct(), "items")
    total = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        texts: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():  # about BLOCK_BYTES of text
            texts.setdefault(row["item_id"], Counter()).update(terms(row["text"]))
        texts = {item_id: counts for item_id, counts in texts.items() if counts}
        if texts:
            names = docs.sparkSession.createDataFrame([*enumerate(texts)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
            part = _search_block(docs, [*texts.values()], k).join(F.broadcast(names), "item").drop("item")
            found = part if found is None else found.union(part)
    if found is None:
        found = asked.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
