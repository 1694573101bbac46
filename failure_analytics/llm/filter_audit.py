"""What quality filters remove, alone and in every order.

The words of all documents form a sparse matrix with a row for each document and
a column for each distinct word. It is kept in compressed sparse rows, cut into
shards of bounded size. Each shard numbers its own words, and a code that is
checked over all shards gives every word one column. The row sums are the
documents' word counts, and the nonzero entries of a row its distinct words. These
decide two of the filters, other measures of the same pass two more. Copies are
found by the digest of the text.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failure_analytics.llm.common import written

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = b"#$%&*|"
SHARD_BYTES = 8 << 20  # text of a shard, unless one document is longer
# The filters and their bits: few words, few distinct words, many capitals, signs, a copy.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}

# Of each document in a shard, beside its row of the matrix.
MEASURES = "ids array<long>, parts array<string>, digests array<binary>, capitals array<long>, chars array<long>, signs array<boolean>"
# Entries of row i lie from row_ends[i - 1] to row_ends[i] in columns and counts.
SHARDS = f"shard long, words array<string>, row_ends array<long>, columns binary, counts binary, {MEASURES}"


def _smallest(values: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes each that hold them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _numbers(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // count}") if count else np.empty(0, "u1")


def _shards(docs: DataFrame) -> DataFrame:
    """Shards whose columns are numbered by each shard's own list of ``words``."""

    def convert(batches):
        task, made = TaskContext.get().partitionId(), 0

        def fresh():
            words = defaultdict(lambda: len(words))
            return words, [], [], [[] for _ in range(6)], 0

        def finished(words, columns, counts, measures, _):
            ends = np.cumsum([len(c) for c in columns])
            join = lambda parts: _smallest(np.concatenate(parts))
            row = [(task << 32) + made, [w.decode() for w in words], ends.tolist(), join(columns), join(counts), *measures]
            names = [field.split()[0] for field in SHARDS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        strings, longs = pa.list_(pa.string()), pa.list_(pa.int64())
        types = [pa.int64(), strings, longs, pa.binary(), pa.binary(), longs, strings, pa.list_(pa.binary()), longs, longs, pa.list_(pa.bool_())]
        state = fresh()
        for batch in batches:
            for doc_id, part, text in zip(*(batch.column(n) for n in ("doc_id", "part", "text"))):
                words, columns, counts, measures, size = state
                text = text.as_py()
                data = text.encode()
                found = Counter(data.split())
                columns.append(np.fromiter(map(words.__getitem__, found), "int64", len(found)))
                counts.append(np.fromiter(found.values(), "int64", len(found)))
                capitals = len(data) - len(data.translate(None, CAPITALS))
                signs = len(data) > len(data.translate(None, SIGNS))
                of_text = doc_id.as_py(), part.as_py(), hashlib.md5(data).digest(), capitals, len(text), signs
                for values, value in zip(measures, of_text):
                    values.append(value)
                state = words, columns, counts, measures, size + len(data) + 100
                if state[-1] >= SHARD_BYTES:
                    yield finished(*state)
                    state, made = fresh(), made + 1
        if state[1]:
            yield finished(*state)

    return docs.mapInArrow(convert, SHARDS)


def document_term_matrix(docs: DataFrame, code: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """The matrix as shards in compressed sparse rows.

    ``docs`` has ``doc_id``, ``part`` and ``text`` without nulls in the last. A
    shard holds ``row_ends``, ``columns`` and ``counts``, the ids of its documents
    and what else was measured in their texts. ``columns`` are places in the
    shard's lists ``words`` and ``codes``. A word has the same code in all shards,
    and no other word has it: words that ``code`` gives one number, a few in ten
    billion, get another each.
    """
    shards = written(_shards(docs), "word-shards")
    word = shards.select(F.explode("words").alias("word")).select(code(F.col("word")).alias("code"), F.hash("word").alias("check"))
    checked = word.groupBy("code").agg(F.min("check").alias("least"), F.max("check").alias("most"))
    shared = [row["code"] for row in checked.where("least <> most").collect()]

    def unique(word: Column) -> Column:
        return F.when(code(word).isin(shared), F.xxhash64(word, F.lit("apart"))).otherwise(code(word)) if shared else code(word)

    return shards.withColumn("codes", F.transform("words", unique))


def dictionary(matrix: DataFrame) -> DataFrame:
    """``code`` and ``word`` of every column of a matrix."""
    return matrix.select(F.inline(F.arrays_zip("codes", "words"))).toDF("code", "word").distinct()


def failed_filters(matrix: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``digest`` and ``failed``, the bits of the filters but E that a document fails."""

    def convert(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["row_ends"])
                starts = np.append(0, ends[:-1])
                summed = np.append(0, np.cumsum(_numbers(row["counts"], ends[-1]), dtype="int64"))
                n_words, distinct = summed[ends] - summed[starts], ends - starts
                failed = FILTERS["A"] * (n_words < 200) + FILTERS["B"] * (100 * distinct < 50 * n_words)
                failed += FILTERS["C"] * (100 * np.array(row["capitals"]) > 2 * np.array(row["chars"])) + FILTERS["D"] * np.array(row["signs"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["parts"], pa.string()), pa.array(row["digests"], pa.binary()), pa.array(failed, pa.int32())],
                    ["doc_id", "part", "digest", "failed"],
                )

    return matrix.select("row_ends", "counts", *(m.split()[0] for m in MEASURES.split(", "))).mapInArrow(convert, "doc_id long, part string, digest binary, failed int")


def _orders() -> str:
    """Every order of the filters, step by step, with the bits of the filter and of those before it."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append({"filter_order": order, "step": step, "bit": FILTERS[name], "before": before})
            before |= FILTERS[name]
    return json.dumps(steps)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each ``source``.

    Filters: A under 200 words, B under half the words distinct, C over 2 % of
    the characters in A-Z, D any of ``#$%&*|``, E the text of a smaller
    ``doc_id``. Returns ``part`` (the source), ``filter_order``, ``step`` and
    the counts ``kept``, ``removed``, ``redundant`` (failing, but removed
    before), ``unique_fails`` (failing this filter only), ``good_lost`` and
    ``toxic_lost`` (removed, with that label) and ``shapley`` (removed by this
    filter, summed over all orders).

    ``docs`` has ``doc_id``, ``text`` and ``source``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. A null text is empty,
    a null source is the part ''. Of rows with equal text, the one with the
    smallest ``doc_id`` is no copy, null coming last; of repeated rows one
    counts as the first. Documents without a label, or without an id, have none.
    No documents give no rows.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    matrix = document_term_matrix(texts)
    flags = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False))
    marked = labels.groupBy("doc_id").agg(flags("quality").alias("good"), flags("toxic").alias("toxic"))
    no = lambda name: F.coalesce(F.col(name), F.lit(False)).alias(name)
    judged = failed_filters(matrix).join(marked, "doc_id", "left").select("doc_id", "part", "digest", "failed", no("good"), no("toxic"))

    # Copies are counted before they meet, so that no group of them is gathered.
    kind = ["part", "failed", "good", "toxic"]
    order = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    alike = judged.groupBy("digest", *kind).agg(F.count("*").alias("n"), F.min(order).alias("first"))
    number = F.row_number().over(Window.partitionBy("digest").orderBy("first", *kind))
    originals = (number == 1).cast("long")
    parted = alike.withColumn("originals", originals).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct("failed", F.col("originals").alias("n")),
            F.struct((F.col("failed") + FILTERS["E"]).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
        )),
    )
    counted = written(parted.groupBy(kind).agg(F.sum("n").alias("n")), "failed-filters")

    steps = F.from_json(F.lit(_orders()), "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    fails, gone = (F.col("failed").bitwiseAND(F.col(name)) != 0 for name in ("bit", "before"))
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    result = counted.select("*", F.inline(steps)).groupBy("part", "filter_order", "step", "bit").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
    )
    return result.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")
