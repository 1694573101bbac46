"""Sharding of documents by a k-d tree over their metadata.

Every node of the tree is cut at the weighted median of its widest dimension
(length, language or source) until the leaves are the shards, each with its
share of the bytes. Medians come from two rounds of distributed histograms.
Equal texts are one unit and stay together. Heavy units, which a cut could not
balance, are placed first, and the tree fills the room they leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failure_analytics.llm.common import written

DIMENSIONS = ("length_at", "lang_at", "source_at")
# A unit with over this share of a shard is heavy; there are at most its inverse for each shard.
HEAVY = 0.01


def _heavy_places(heavy: list, target: float, shards: int) -> tuple[list[tuple], list[float]]:
    """(unit, part, parts, shard), the largest first into the emptiest shard; units larger than a shard in parts."""
    loads, places, parts = [0.0] * shards, [], []
    for unit, size in heavy:
        n = 1 if size <= target else int(2 * size // target) + 1
        parts += [(size / n, unit, part, n) for part in range(n)]
    for size, unit, part, n in sorted(parts, reverse=True):
        shard = loads.index(min(loads))
        loads[shard] += size
        places.append((unit, part, n, shard))
    return places, loads


def _cuts(units: DataFrame, splits: DataFrame) -> list:
    """For each node of ``splits``, the key at which its share of the bytes lies on the left."""
    value = F.element_at(F.array(*DIMENSIONS), F.col("dimension"))
    keyed = units.join(F.broadcast(splits), "node").withColumn("key", _key(value))

    def bucket(rows: DataFrame, number) -> DataFrame:
        counts = rows.groupBy("node", "want", number.alias("bucket")).agg(F.sum("bytes").alias("bytes"))
        upto = Window.partitionBy("node").orderBy("bucket")
        summed = counts.withColumn("upto", F.sum("bytes").over(upto))
        reached = summed.where(F.col("upto") >= F.col("want")).groupBy("node")
        return reached.agg(F.min_by(F.struct("bucket", (F.col("want") - F.col("upto") + F.col("bytes")).alias("rest")), "bucket").alias("x"))

    high = F.broadcast(bucket(keyed, F.shiftright("key", 16)).select("node", F.col("x.bucket").alias("high"), F.col("x.rest").alias("rest")))
    inside = keyed.join(high, "node").where(F.shiftright("key", 16) == F.col("high")).withColumn("want", F.col("rest"))
    low = bucket(inside, F.col("key").bitwiseAND(F.lit(0xFFFF)))
    return low.join(high, "node").select("node", (F.shiftleft("high", 16) + F.col("x.bucket") + 1).alias("cut")).collect()


def _key(value):
    """Twelve bits of the dimension, then twenty of the unit's hash to part equal values."""
    return F.shiftleft((value * 4095).cast("long"), 20) + F.col("unit").bitwiseAND(F.lit(0xFFFFF))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus one (null text: no bytes). Shards
    are nearly equal in size; ``slot`` numbers a shard's rows from 0 without
    gaps. Null languages and sources are values like any other. Repeated rows
    keep together as equal texts do, unless these alone outweigh a shard.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    code = lambda c: F.pmod(F.xxhash64(F.coalesce(c, F.lit(""))), F.lit(4096)) / 4096
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("unit"),
            code("lang").alias("lang_at"),
            code("source").alias("source_at"),
        ),
        "shard-rows",
    )
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    target = total / shards
    units = rows.groupBy("unit").agg(
        F.sum("size").alias("bytes"),
        F.least(F.log2(F.max("size")) / 40, F.lit(1.0)).alias("length_at"),
        F.min("lang_at").alias("lang_at"),
        F.min("source_at").alias("source_at"),
    )
    units = written(units, "shard-units")
    heavy = units.where(F.col("bytes") > HEAVY * target).select("unit", "bytes").collect()  # at most shards / HEAVY rows
    places, loads = _heavy_places(heavy, target, shards)
    room = [max(target - load, 0.0) for load in loads]

    # The tree: node 1 has all shards, and node n is cut into 2n and 2n + 1.
    light = units.where(F.col("bytes") <= HEAVY * target).withColumn("node", F.lit(1).cast("long"))
    nodes, leaves = {1: (0, shards)}, {}
    while nodes:
        leaves |= {n: a for n, (a, b) in nodes.items() if b - a == 1}
        nodes = {n: ab for n, ab in nodes.items() if n not in leaves}
        if not nodes:
            break
        widths = [F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(-i).alias("d")) for i, d in enumerate(DIMENSIONS, 1)]
        found = light.groupBy("node").agg(F.sum("bytes").alias("bytes"), F.greatest(*widths).alias("widest")).collect()
        splits = []
        for r in found:
            if r["node"] in nodes:
                a, b = nodes[r["node"]]
                left, all_ = sum(room[a : (a + b) // 2]), sum(room[a:b])
                splits.append((r["node"], -r["widest"]["d"], r["bytes"] * (left / all_ if all_ else 0.5)))
        if splits:
            split = spark.createDataFrame(splits, "node long, dimension int, want double")
            cuts = {r["node"]: r["cut"] for r in _cuts(light, split)}
            cut = spark.createDataFrame([(n, d, cuts.get(n, 1 << 40)) for n, d, _ in splits], "node long, dimension int, cut long")
            right = _key(F.element_at(F.array(*DIMENSIONS), F.col("dimension"))) >= F.col("cut")
            light = light.join(F.broadcast(cut), "node", "left").withColumn(
                "node", F.when(F.col("cut").isNull(), F.col("node")).otherwise(2 * F.col("node") + right.cast("int"))
            ).drop("dimension", "cut")
        nodes = {2 * n + side: ab for n, (a, b) in nodes.items() for side, ab in enumerate(((a, (a + b) // 2), ((a + b) // 2, b)))}

    leaf = spark.createDataFrame(sorted(leaves.items()), "node long, shard int")
    by_unit = light.join(F.broadcast(leaf), "node").select("unit", "shard")
    by_part = spark.createDataFrame(places, "unit long, part int, parts int, shard int")
    is_heavy = rows.join(F.broadcast(by_part.select("unit", "parts").distinct()), "unit", "left")
    part = F.pmod(F.xxhash64("doc_id", "unit"), F.col("parts")).cast("int")
    placed = is_heavy.where("parts is null").drop("parts").join(by_unit, "unit").unionByName(
        is_heavy.where("parts is not null").withColumn("part", part).drop("parts").join(F.broadcast(by_part.drop("parts")), ["unit", "part"]).drop("part")
    )
    # Slots: number the rows within blocks of bounded size, then add what lies before each block.
    blocks = count // 100_000 + 1
    placed = written(placed.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32", F.monotonically_increasing_id()), F.lit(blocks))), "shard-places")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id"))
    return placed.withColumn("number", number).join(first, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot")
    )
