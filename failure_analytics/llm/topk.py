"""Exact search for the vectors with the largest inner products.

Vectors are dealt to shards of bounded size, and each shard is arranged as a
ball tree. For a query q, no vector in a ball with centre c and radius r has an
inner product above ``q.c + |q| r``; nodes are visited in the order of this
bound, and a node is skipped once the bound is below the query's kth score.
A first pass looks only at each shard's most promising leaf. The kth scores it
finds are shared, so that the second pass skips most of every shard at once.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failure_analytics.llm.common import written

LEAF = 64
SLACK = 1e-6  # relative room for rounding in the bounds; scores themselves are exact integers
FOUND = "query_id long, vec_id long, score long"


@dataclass
class BallTree:
    """Balls over consecutive rows of ``vectors``; node i has the children 2i + 1 and 2i + 2."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: list[tuple[int, int]]
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        order = np.arange(len(ids))
        levels = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF))))
        spans = [(0, len(ids))]
        for node in range(2**levels - 1):
            start, stop = spans[node]
            part = vectors[order[start:stop]].astype("float64")
            middle = (stop - start) // 2
            if len(part) > 1:  # part along the line between two points far from each other
                far = part[np.argmax(((part - part[0]) ** 2).sum(1))]
                other = part[np.argmax(((part - far) ** 2).sum(1))]
                order[start:stop] = order[start:stop][np.argpartition(part @ (other - far), middle)]
            spans += [(start, start + middle), (start + middle, stop)]
        ids, vectors = ids[order], vectors[order]
        centres = np.array([vectors[a:b].mean(0) if b > a else np.zeros(vectors.shape[1]) for a, b in spans])
        radii = np.array([np.sqrt(((vectors[a:b] - c) ** 2).sum(1).max()) if b > a else 0 for (a, b), c in zip(spans, centres)])
        return cls(ids, vectors, spans, centres, radii)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int, leaves: int | None):
        """For each query, its best rows here with scores of ``least`` or more; ``leaves`` bounds the leaves visited."""
        norms = np.sqrt((queries.astype("float64") ** 2).sum(1))
        bounds = queries @ self.centres.T + norms[:, None] * self.radii
        bounds += SLACK * (1 + np.abs(bounds))
        first_leaf = len(self.spans) // 2
        for query, own, floor, bound in zip(queries, query_ids, least, bounds):
            scores, ids = np.empty(0, "int64"), np.empty(0, "int64")
            open_, seen = [0], 0
            while open_ and (leaves is None or seen < leaves):
                node = open_.pop()
                if bound[node] < floor:
                    continue
                if node < first_leaf:
                    open_ += sorted((2 * node + 1, 2 * node + 2), key=bound.__getitem__)  # the higher bound is next
                    continue
                start, stop = self.spans[node]
                new = self.vectors[start:stop] @ query
                keep = (new >= floor) & (self.ids[start:stop] != own)
                scores, ids = np.append(scores, new[keep]), np.append(ids, self.ids[start:stop][keep])
                seen += 1
                if len(scores) >= k:
                    best = np.lexsort((ids, -scores))[:k]
                    scores, ids = scores[best], ids[best]
                    floor = max(floor, scores[-1])
            yield own, ids, scores


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of ``scale`` times each component of ``embedding``.

    Vectors that are null, empty or hold null or non-finite components are left out.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(usable & (F.size("embedding") > 0) & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"))


def _packed(rows: DataFrame, id_: str, size: int, build) -> DataFrame:
    """Rows in groups of about ``size``, each as one binary value."""
    groups = max(1, -(-rows.count() // size))

    def convert(keys, table):
        vectors = np.array(table["vector"].to_pylist(), "int64")
        least = table["least"].to_numpy() if "least" in table.column_names else None
        packed = pickle.dumps(build(table[id_].to_numpy(), vectors, least))
        return pa.table({"part": pa.array([keys[0].as_py()], pa.int64()), "packed": pa.array([packed], pa.binary())})

    dealt = rows.withColumn("part", F.pmod(F.xxhash64(id_, "vector"), F.lit(groups)))
    return dealt.groupBy("part", F.size("vector").alias("dims")).applyInArrow(convert, "part long, packed binary").select(
        "packed"
    )


def _search(trees: DataFrame, queries: DataFrame, k: int, leaves: int | None) -> DataFrame:
    def convert(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                tree, (ids, vectors, least) = (pickle.loads(batch.column(c)[row].as_py()) for c in range(2))
                if vectors.shape[1] != tree.vectors.shape[1]:
                    continue
                for own, found, scores in tree.search(ids, vectors, least, k, leaves):
                    yield pa.RecordBatch.from_pydict(
                        {"query_id": np.full(len(found), own), "vec_id": found, "score": scores}
                    )

    # The stated queries meet all vectors, in blocks: each row pairs one block with one shard.
    pairs = trees.select(F.col("packed").alias("tree")).crossJoin(queries.select(F.col("packed").alias("queries")))
    return pairs.repartition(F.xxhash64("tree", "queries")).mapInArrow(convert, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, block_rows: int = 1024) -> DataFrame:
    """The ``k`` vectors with the largest integer inner products with each query, ties to smaller ids.

    Both tables have ``vec_id`` and ``vector`` (whole numbers) from
    :func:`quantized`. A row with the query's own id is no candidate, and only
    vectors of equal length meet. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; all candidates if there are fewer than ``k``.
    Repeated rows count as often as they occur, as queries once.
    """
    lowest = -(1 << 62)
    trees = written(_packed(vectors, "vec_id", shard_rows, lambda ids, rows, _: BallTree.build(ids, rows)), "ball-trees")
    asked = queries.dropDuplicates(["vec_id"])
    pack = lambda ids, rows, least: (ids, rows, np.full(len(ids), lowest) if least is None else least)
    first = _search(trees, written(_packed(asked, "vec_id", block_rows, pack), "query-blocks"), k, leaves=1)
    kth = _best(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    informed = written(asked.join(kth, "vec_id", "left").fillna(lowest, ["least"]), "query-bounds")
    found = _search(trees, written(_packed(informed, "vec_id", block_rows, pack), "query-blocks"), k, leaves=None)
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
