"""Removal of byte strings that already occurred earlier in the corpus.

Every string of ``length`` bytes contains an anchor: the 24 bytes with the
smallest hash among its 24-byte parts. Equal strings have equal anchors, so only
text around anchors that occur more than once can repeat. Equal stretches of
such text are settled by comparing places. Different ones are cut into blocks of
strings that lie alike around the anchor. Blocks that share what all their
strings have in common go to one task, which builds the Burrows-Wheeler
transform with common prefixes for all its blocks together and column by column:
every round inserts one more symbol of each block and rewrites the files that
hold both arrays. Suffixes with ``length`` common bytes are then neighbours.
"""

from __future__ import annotations

import hashlib
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failure_analytics.llm.common import forget, with_others_aside, written
from failure_analytics.llm.shared_index import SharedIndex

ANCHOR = 24
END = 0xFF  # no byte of UTF-8 text, so it can end a stretch
PART = 1 << 23  # bytes of a very long text that are searched for anchors at once
# Anchors with more places than this would gather too much text in one task.
# Around them, every string is a stretch of its own and is settled by its digest.
COMMON = 10_000
# The same holds for blocks: with more than this many alike, their strings are settled one by one.
ALIKE = 1_000
BLOCKS = 4  # to which the strings around one anchor are dealt
TASK_BYTES = 1 << 20

RESULTS = ("kept_bytes", "n_bytes", "n_removed", "n_spans")


def anchors(text: bytes, length: int):
    """Yield arrays (start, strings, anchor hash, anchor's place): runs of strings that share one anchor."""
    if len(text) < length:
        return
    slots = length - ANCHOR + 1
    for base in range(0, len(text) - length + 1, PART):
        part = text[base : base + PART + length - 1]
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        mixed = words[:-16] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:-8] * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[16:]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(31)
        least = mixed & ~np.uint64(0xFFFFFF) | np.arange(len(mixed), dtype="uint64")
        span = 1
        while 2 * span <= slots:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < slots:
            least = np.minimum(least[: len(least) - slots + span], least[slots - span :])
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        strings = np.diff(np.append(starts, len(least)))
        places = (least[starts] & np.uint64(0xFFFFFF)).astype("int64")
        yield base + starts, strings, mixed[places].view("int64"), base + places


def least_between(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The least of ``size`` values from each ``start`` on; 0 where ``size`` is 0."""
    least = np.zeros(len(start), values.dtype)
    level = np.frexp(size)[1]  # two runs of 2 ** (level - 1) values cover the range
    for k in range(1, int(level.max(initial=0)) + 1):
        at = np.flatnonzero(level == k)
        if len(at):
            first = start[at]
            least[at] = np.minimum(values[first], values[first + size[at] - (1 << (k - 1))])
        values = np.minimum(values[: -(1 << (k - 1))], values[1 << (k - 1) :])
    return least


def equal_strings(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, class) of every string of ``length`` bytes that has an equal one."""
    count = len(texts)
    sizes = np.array([len(t) for t in texts])
    rounds = int(sizes.max())
    counter = "uint8" if rounds < 256 else "uint16" if rounds < 1 << 16 else "uint32"
    with tempfile.TemporaryDirectory() as folder:
        columns, transform, prefixes = (f"{folder}/{n}" for n in ("columns", "transform", "prefixes"))
        # The symbols in the order they are inserted: the last of each text, then those before.
        table = np.full((count, rounds), END, "uint8")
        for row, text in enumerate(texts):
            table[row, : len(text)] = np.frombuffer(text, "uint8")[::-1]
        np.ascontiguousarray(table.T).tofile(columns)
        del table
        np.full(count, END, "uint8").tofile(transform)
        np.zeros(count, counter).tofile(prefixes)
        rows = np.arange(count)  # where each text's last inserted suffix stands
        owner = np.arange(count)
        with open(columns, "rb") as symbols:
            for _ in range(rounds):
                column = np.fromfile(symbols, "uint8", count)
                active = column[owner] != END
                owner, rows = owner[active], rows[active]
                last, common = np.fromfile(transform, "uint8"), np.fromfile(prefixes, counter)
                last[rows] = column[owner]
                order = np.argsort(last, kind="stable")  # by first symbol of the suffixes one longer
                is_new = np.zeros(len(last), bool)
                is_new[rows] = True
                at = np.flatnonzero(is_new[order])  # END sorts last, so these are the new suffixes' ranks
                by_symbol = np.lexsort((rows, column[owner]))
                owner, rows = owner[by_symbol], rows[by_symbol]
                size = np.count_nonzero(last != END)

                # One more than the least common prefix between neighbours with the same first symbol.
                before, after = order[np.maximum(at - 1, 0)], order[np.minimum(at + 1, len(order) - 1)]
                upper, lower = np.append(before, rows), np.append(rows, after)
                valid = np.append(at > 0, at + 1 < size) & (last[upper] == last[lower])
                found = least_between(common, upper + 1, np.where(valid, lower - upper, 0)) + valid
                with_before, with_after = found[: len(rows)], found[len(rows) :]
                rows = count + at
                total = len(last) + len(rows)
                old = np.ones(total, bool)
                old[rows] = False
                new_last, new_common = np.full(total, END, "uint8"), np.zeros(total + 1, counter)
                new_last[old] = last
                new_common[:-1][old] = common
                new_common[rows + 1] = with_after
                new_common[rows] = with_before
                new_last.tofile(transform)
                new_common[:-1].tofile(prefixes)
        last, common = np.fromfile(transform, "uint8"), np.fromfile(prefixes, counter)
    # Walk from each text's end to its start to learn which suffix each row is.
    group = np.cumsum(common < length)
    sizes_of = np.bincount(group)
    step = np.empty(len(last), "int64")
    step[np.argsort(last, kind="stable")] = count + np.arange(len(last))
    rows, owner, found = np.arange(count), np.arange(count), []
    for taken in range(1, rounds + 1):
        keep = sizes[owner] >= taken
        owner = owner[keep]
        rows = step[rows[keep]]
        if taken >= length:
            hit = sizes_of[group[rows]] > 1
            found.append((owner[hit], sizes[owner[hit]] - taken, group[rows[hit]]))
    text, start, class_ = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, "int64"),) * 3
    return text, start, class_


def _stretches(docs: DataFrame, repeated: SharedIndex, copies: SharedIndex, length: int) -> DataFrame:
    """Text around repeated anchors: where it starts, its number of strings, a digest and the bytes."""
    schema = "row_key long, doc_id long, start long, strings int, anchor long, digest binary, bytes binary, at_anchor int"

    def convert(batches):
        for batch in batches:
            keys, ids = batch.column("row_key").to_numpy(), batch.column("doc_id").to_numpy()
            skip = copies.find(keys) > 0
            found = []
            for row in np.flatnonzero(~skip):
                text = batch.column("text")[row].as_py().encode()
                found += [(row, *x) for x in anchors(text, length)]
            if not found:
                continue
            counts = repeated.find(np.concatenate([x[3] for x in found]))
            at, out = 0, []
            for row, starts, strings, hashes, places in found:
                times = counts[at : at + len(starts)]
                at += len(starts)
                flagged = np.flatnonzero(times)
                if not len(flagged):
                    continue
                text = batch.column("text")[row].as_py().encode()
                for i in flagged.tolist():
                    start, n = int(starts[i]), int(strings[i])
                    if times[i] > COMMON:
                        for s in range(start, start + n):
                            digest = hashlib.md5(text[s : s + length]).digest()
                            out.append((keys[row], ids[row], s, 1, int.from_bytes(digest[:8], "little", signed=True), digest, None, None))
                    else:
                        data = text[start : start + n + length - 1]
                        out.append((keys[row], ids[row], start, n, hashes[i], hashlib.md5(data).digest(), data, int(places[i]) - start))
                if len(out) > 50_000:
                    yield _rows(out)
                    out = []
            if out:
                yield _rows(out)

    def _rows(out):
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int32()]
        names = [x.split()[0] for x in schema.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return docs.mapInArrow(convert, schema)


def _blocks(firsts: DataFrame, length: int) -> DataFrame:
    """The strings of each stretch, dealt to blocks by how far they reach to the left of the anchor.

    ``offset`` is the block's place in the stretch, and ``core`` a hash of the
    bytes that lie in each string of the block. Equal strings have equal cores.
    """
    most = length - ANCHOR
    step = most // BLOCKS + 1

    def block(least: int) -> Column:
        upto = min(least + step - 1, most)
        offset = F.greatest(F.col("at_anchor") - upto, F.lit(0))
        last = F.least(F.length("bytes") - length, F.col("at_anchor") - least)
        core = F.substring("bytes", F.col("at_anchor") - least + 1, F.lit(least + length - upto))
        data = F.substring("bytes", offset + 1, last - offset + length)
        return F.when(offset <= last, F.struct(offset.alias("offset"), F.xxhash64(core, F.lit(least)).alias("core"), data.alias("block")))

    blocks = F.explode(F.array_compact(F.array(*(block(x) for x in range(0, most + 1, step)))))
    found = firsts.where("bytes is not null").select("digest", "first", blocks.alias("b"))
    return found.select("digest", "b.*", F.struct("first.doc_id", (F.col("first.start") + F.col("b.offset")).alias("start")).alias("place"))


def _compared(blocks: DataFrame, length: int) -> DataFrame:
    """For different blocks with equal cores: parts of them that occur earlier in another one."""

    def convert(batches):
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        digests, offset = table["digest"].to_pylist(), table["offset"].to_numpy()
        text, start, class_ = equal_strings(table["block"].to_pylist(), length)
        doc, place = table["doc_id"].to_numpy()[text], table["start"].to_numpy()[text] + start
        order = np.lexsort((place, doc, class_))
        new = np.append(True, class_[order][1:] != class_[order][:-1])[: len(order)]
        first = order[new][np.cumsum(new) - 1] if len(order) else order
        later = (doc[order] > doc[first]) | (place[order] > place[first])
        text, start = text[order][later], start[order][later]
        order = np.lexsort((start, text))
        text, start = text[order], start[order]
        if len(text):
            cut = np.append(True, (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1))
            begins = np.flatnonzero(cut)
            ends = np.append(begins[1:], len(text)) - 1
            yield pa.RecordBatch.from_pydict(
                {
                    "digest": pa.array([digests[t] for t in text[begins]], pa.binary()),
                    "part_from": pa.array((offset[text[begins]] + start[begins]).astype("int64")),
                    "part_to": pa.array((offset[text[ends]] + start[ends]).astype("int64") + length),
                }
            )

    return blocks.mapInArrow(convert, "digest binary, part_from long, part_to long")


def _different_blocks(blocks: DataFrame, length: int) -> DataFrame:
    """Settle equal blocks by their places and compare the first of each with the others of its core."""
    same = Window.partitionBy("core", "block").orderBy("place")
    ranked = written(blocks.withColumn("first_place", F.first("place").over(same)), "equal-blocks")
    again = ranked.where("place > first_place").select(
        "digest", F.col("offset").cast("long").alias("part_from"), (F.col("offset") + F.length("block")).cast("long").alias("part_to")
    )
    firsts = ranked.where("place = first_place")
    different = firsts.groupBy("core").agg(F.count("*").alias("n"), F.sum(F.length("block")).alias("bytes")).where("n > 1")
    different = written(different, "different-cores")
    total = different.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    dealt = firsts.join(different.select("core"), "core").select("core", "digest", "offset", "place.doc_id", "place.start", "block")
    return again.union(_compared(dealt.repartition(total // TASK_BYTES + 1, "core"), length))


def _common_blocks(blocks: DataFrame, length: int) -> DataFrame:
    """Parts of blocks whose core is very common, string by string."""
    at = F.explode(F.sequence(F.lit(0), F.length("block") - length))
    strings = blocks.select("digest", "offset", "place", "block", at.alias("at")).select(
        "digest",
        (F.col("offset") + F.col("at")).cast("long").alias("part_from"),
        F.struct("place.doc_id", (F.col("place.start") + F.col("at")).alias("start")).alias("place"),
        F.md5(F.substring("block", F.col("at") + 1, F.lit(length))).alias("string"),
    )
    first = strings.groupBy("string").agg(F.min("place").alias("first_place"))
    later = strings.join(first, "string").where("place > first_place")
    return later.select("digest", "part_from", (F.col("part_from") + length).alias("part_to"))


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte ranges ``start`` to ``stop`` of each ``row_key`` that earlier strings of ``length`` bytes cover.

    ``docs`` has ``row_key``, ``doc_id`` and ``text`` without nulls. Ranges may overlap.
    """
    # Texts equal to an earlier one are covered from end to end.
    slim = docs.select("row_key", "doc_id", F.md5("text").alias("digest"), F.octet_length("text").alias("bytes"))
    slim = written(slim.where(F.col("bytes") >= length), "texts")
    earliest = slim.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copied = slim.join(earliest, "digest").where("doc_id > first").select("row_key", "bytes").distinct()
    copied = written(copied, "copies")
    copies = SharedIndex.write(copied.select(F.col("row_key").alias("key"), F.lit(1).cast("long").alias("value")), "copies")

    def find_anchors(batches):
        for batch in batches:
            rows = np.flatnonzero(copies.find(batch.column("row_key").to_numpy()) == 0)
            texts = (batch.column("text")[r].as_py().encode() for r in rows)
            found = [x[2] for text in texts for x in anchors(text, length)]
            if found:
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": keys, "n": counts})

    counted = docs.select("row_key", "text").mapInArrow(find_anchors, "key long, n long").groupBy("key")
    repeated = SharedIndex.write(counted.agg(F.sum("n").alias("value")).where("value > 1"), "anchors")
    stretches = written(_stretches(docs, repeated, copies, length), "stretches")

    # The text of a stretch is kept once, and no longer than it takes to compare it.
    place = F.struct("doc_id", "start")
    firsts = written(
        stretches.groupBy("digest").agg(F.min(place).alias("first"), F.first("bytes").alias("bytes"), F.first("at_anchor").alias("at_anchor")),
        "first-stretches",
    )
    occurrences = stretches.join(firsts.select("digest", "first"), "digest").select(
        "row_key", "start", "strings", (place > F.col("first")).alias("again"), "digest"
    )
    occurrences = written(occurrences, "occurrences")
    forget(stretches)
    found = _blocks(firsts, length)
    alike = found.groupBy("core").agg(F.count("*").alias("alike")).where("alike > 1")
    blocks = written(found.join(alike, "core"), "blocks")
    forget(firsts)
    parts = _different_blocks(blocks.where(F.col("alike") <= ALIKE), length).union(_common_blocks(blocks.where(F.col("alike") > ALIKE), length))
    parts = written(parts, "repeated-parts")
    forget(blocks)

    again = occurrences.where("again").select("row_key", "start", (F.col("start") + F.col("strings") + length - 1).alias("stop"))
    partly = occurrences.where("not again").join(parts, "digest").select(
        "row_key", (F.col("start") + F.col("part_from")).alias("start"), (F.col("start") + F.col("part_to")).alias("stop")
    )
    whole = copied.select("row_key", F.lit(0).cast("long").alias("start"), F.col("bytes").cast("long").alias("stop"))
    return again.union(partly).union(whole)


def remove_repeats(docs: DataFrame, length: int = 100, as_text: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or before in the same document; a
    null ``doc_id`` comes last. Strings are judged on the input. Adds
    ``kept_bytes`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``, and keeps
    all other columns. With ``as_text``, ``kept_bytes`` is a string without the
    characters that a cut has split. A null text counts as empty. Repeated rows keep what one
    such row would keep, and rows that share a ``doc_id`` are one document.
    """
    return with_others_aside(docs, ["doc_id", "text"], lambda d: _without_repeats(d, length, as_text), RESULTS)


def _without_repeats(docs: DataFrame, length: int, as_text: bool) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", F.md5(text)))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    spans = repeated_spans(keyed.select("row_key", order.alias("doc_id"), text.alias("text")), length)
    spans = spans.groupBy("row_key").agg(F.collect_list(F.struct("start", "stop")).alias("cut"))  # of one document's length at most
    schema = docs.withColumns(
        {"kept_bytes": F.lit("" if as_text else b""), **{n: F.lit(0).cast("long") for n in ("n_bytes", "n_removed", "n_spans")}}
    ).schema
    columns = docs.columns

    def convert(batches):
        for batch in batches:
            out = []
            for value, cut in zip(batch.column("text"), batch.column("cut")):
                data, pieces, at, n_spans = (value.as_py() or "").encode(), [], 0, 0
                end = -1
                for span in sorted((s["start"], s["stop"]) for s in cut.as_py() or []):
                    if span[0] > end:
                        pieces.append(data[at : span[0]])
                        n_spans += 1
                    end = at = max(end, span[1])
                pieces.append(data[at:])
                left = b"".join(pieces)
                out.append((left.decode(errors="ignore") if as_text else left, len(data), len(data) - len(left), n_spans))
            values = list(zip(*out)) or [()] * 4
            types = [pa.string() if as_text else pa.binary(), *[pa.int64()] * 3]
            added = {n: pa.array(v, t) for n, v, t in zip(RESULTS, values, types)}
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in columns} | added)

    return keyed.join(spans, "row_key", "left").mapInArrow(convert, schema)
