"""Near-duplicate groups by SimHash fingerprints.

Two fingerprints that differ in at most ``d`` bits share at least ``8 - d`` of
their eight bytes, position by position. The inverted index therefore lists
fingerprints under each set of ``8 - d`` positions with the bytes found there,
so that a shared entry shows that a pair has the guaranteed minimum of matches
and pairs with fewer never meet. Pairs that meet are verified bit by bit.
Copies share one fingerprint and enter the index once, whatever their number.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failure_analytics.llm.common import with_others_aside, written
from failure_analytics.llm.components import connected_components

SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased. Fewer than ``words`` words make one shingle, no words
    give zero. A bit is 1 if it is set in over half the shingle hashes.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    stops = ends[words - 1 :].tolist() or [len(joined)]
    starts = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, "int64")
    for at in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[at : at + 8192].view("uint8").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """Add ``fingerprint`` (long) from the whole ``text``; other columns are kept."""
    kept = docs.drop("fingerprint")
    names = kept.columns

    def convert(batches):
        for batch in batches:
            columns = {n: batch.column(n) for n in names}
            values = [fingerprint(x.as_py(), words) for x in batch.column("text")]
            yield pa.RecordBatch.from_pydict(columns | {"fingerprint": pa.array(values, pa.int64())})

    return kept.mapInArrow(convert, kept.withColumn("fingerprint", F.lit(0).cast("long")).schema)


def near_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""

    def entry(positions: tuple[int, ...]) -> Column:
        mask = sum(0xFF << (8 * p) for p in positions)
        bytes_there = F.col("a").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        return F.struct(F.lit(sum(1 << p for p in positions)).alias("positions"), bytes_there.alias("bytes"))

    entries = F.array(*map(entry, combinations(range(8), 8 - max_bits)))
    index = prints.select(F.col("fingerprint").alias("a")).distinct().select("a", F.inline(entries))
    # Spark takes the index for as small as the fingerprints, and would send it whole to the driver and every executor.
    pairs = index.join(index.withColumnRenamed("a", "b").hint("merge"), ["positions", "bytes"])
    return pairs.where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b").distinct()


def _linked(prints: DataFrame, max_bits: int, first: Column) -> DataFrame:
    """``fingerprint``, its ``component`` (never null) and the least ``first`` of its rows."""
    smallest = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    groups = connected_components(near_pairs(prints, max_bits))  # fingerprints without a link are absent
    return smallest.join(groups, smallest["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to. Null
    and empty texts have fingerprint zero and are linked like any other.
    Repeated rows stay. A null ``doc_id`` never names a component unless all
    of the group's are null.
    """
    prints = written(fingerprints(docs.select("doc_id", "text"), words).drop("text"), "fingerprints")
    named = _linked(prints, max_bits, F.col("doc_id"))
    components = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = written(named.join(components, "component").select("fingerprint", "component_id"), "components")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    It is the one with the smallest ``doc_id``, and among texts that share this
    id the one with the smallest digest. Rows without an id come last. The id
    need not be unique: rows of different groups never replace each other.
    """
    return with_others_aside(docs, ["doc_id", "text"], lambda d: _firsts_of_groups(d, words, max_bits))


def _firsts_of_groups(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    marked = docs.withColumn("text_digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    prints = written(fingerprints(marked.select("doc_id", "text", "text_digest"), words).drop("text"), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("first_id"), F.col("text_digest").alias("first_digest"))
    first = _linked(prints, max_bits, order).groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    # Equal texts are in one group, so id and digest together name a row of one group only.
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_digest") == F.col("first_digest"))
    return marked.join(first, is_first).dropDuplicates(["first_id", "first_digest"]).select(docs.columns)
