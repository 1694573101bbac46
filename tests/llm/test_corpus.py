"""Corpus operators against brute force and round trips, on small made-up rows with odd cases among them."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from failure_analytics.llm import byte_bpe, html_text, ngram_lm, packing, quality, repeated_spans, sharding, simhash, topk, warc
from failure_analytics.llm.common import new_shared_folder
from failure_analytics.llm.queries import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long, length long, ids string, rank int"
pick = random.Random(7)
WORDS = ["".join(pick.choices("abcdefgéß", k=pick.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(pick.choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, copies, near copies, a shared passage, nulls, repeats and a very long text."""
    passage = prose(60)
    texts = [prose(pick.randint(55, 150)) for _ in range(40)]
    texts += [texts[0]] * 5 + [texts[1].replace(" ", "  ", 1), texts[2] + " end", prose(30) + passage + prose(60), prose(70) + passage]
    texts += ["", None, " \n\t ", "one", "Ab\x85 İ 漢字 \x1c 😀 's 12", prose(9000), "#$% " * 80, "same line\n" * 40]
    found = [(i, t, "en" if i % 3 else None, f"s{i % 2}", None, 7, "x", 1) for i, t in enumerate(texts)]
    return found + [found[3], found[3], (None, texts[4], None, None, 1, 1, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_byte_tokens_equal_tiktoken_and_decode(docs, rows, empty):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    assert len(got) == len(rows)
    for r in got:
        assert np.frombuffer(r["ids"], "<u4").tolist() == own.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_packing_places_every_token_once(docs, rows, empty):
    path = tokenizer_file("word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    got = packing.pack(packing.tokenize_pieces(docs, path, 256), 256).toPandas()
    ids = got.sort_values(["doc_id", "piece"]).groupby("doc_id").ids.apply(lambda x: b"".join(map(bytes, x)))
    for doc_id, text, *_ in rows[:58]:
        if doc_id not in (3, None):  # that row is repeated
            assert np.frombuffer(ids[doc_id], "<u4").tolist() == [*own.encode(text or "", add_special_tokens=False).ids, 0]
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 256
    assert packing.pack(packing.tokenize_pieces(empty, path)).count() == 0


def test_bin_completion_finds_the_fewest_bins():
    def fewest(items, bins=()):
        if not items:
            return len(bins)
        head, *rest = items
        options = [fewest(rest, (*bins, 10 - head))]
        options += [fewest(rest, (*bins[:i], b - head, *bins[i + 1 :])) for i, b in enumerate(bins) if b >= head]
        return min(options)

    for _ in range(40):
        items = sorted((pick.randint(1, 10) for _ in range(pick.randint(0, 7))), reverse=True)
        bins = packing.BinCompletion(Counter(items), 10).solve()
        assert Counter(n for b, times in bins for n in b * times) == Counter(items)
        assert sum(times for _, times in bins) == fewest(items)


def test_thousands_of_empty_texts_are_packed(spark):
    texts = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, 'some words here', if(id % 3 = 1, '', null)) as text")
    got = packing.pack(packing.tokenize_pieces(texts, tokenizer_file("word_bpe_49k.json"))).toPandas()
    assert len(got) == 5000 and got.sequence_id.nunique() == -(-got.length.sum() // 2048)
    bins = packing.BinCompletion({1: 5000}, 2048).solve()
    assert sorted(len(bin_) for bin_, times in bins for _ in range(times)) == [904, 2048, 2048]


def test_fingerprint_groups_equal_brute_force(docs, rows, empty):
    def brute(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    got = simhash.near_duplicate_groups(docs).collect()
    prints = {brute(t) for _, t, *_ in rows}
    assert Counter(r["fingerprint"] for r in got) == Counter(f"{brute(t):016x}" for _, t, *_ in rows)
    group = {p: p for p in prints}
    for _ in prints:
        group = {p: min(group[q] for q in prints if (p ^ q).bit_count() <= 2) for p in prints}
    first: dict = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[group[brute(text)]] = min(doc_id, first.get(group[brute(text)], doc_id))
    assert all(r["component_id"] == first[group[int(r["fingerprint"], 16)]] for r in got)
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_index_of_fingerprints_is_never_sent_whole(spark, scratch):
    path = f"{scratch}/prints"
    spark.range(100).select(F.xxhash64("id").alias("fingerprint")).write.mode("overwrite").parquet(path)
    pairs = simhash.near_pairs(spark.read.parquet(path))
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_repeated_strings_go_from_all_but_the_first_place(docs, rows, empty):
    seen: dict = {}
    want: dict = {}
    for doc_id, text in sorted({(math.inf if i is None else i, t or "") for i, t, *_ in rows}):
        data = text.encode()
        cut = bytearray(len(data))
        for at in range(len(data) - 99):
            if seen.setdefault(data[at : at + 100], (doc_id, at)) < (doc_id, at):
                cut[at : at + 100] = b"\1" * 100
        want[doc_id, text] = bytes(x for x, gone in zip(data, cut) if not gone)
    for r in repeated_spans.remove_repeats(docs).collect():
        assert bytes(r["kept_bytes"]) == want[math.inf if r["doc_id"] is None else r["doc_id"], r["text"] or ""]
        assert r["n_bytes"] - r["n_removed"] == len(r["kept_bytes"])
    assert repeated_spans.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("limit", ["COMMON", "ALIKE"])
def test_common_passages_give_the_same_result(docs, monkeypatch, limit):
    columns = ["doc_id", "n_removed", "n_spans"]
    usual = Counter(map(tuple, repeated_spans.remove_repeats(docs).select(columns).collect()))
    monkeypatch.setattr(repeated_spans, limit, 1)
    assert Counter(map(tuple, repeated_spans.remove_repeats(docs).select(columns).collect())) == usual


def test_quality_measures_and_verdicts(docs, rows, empty):
    got = {r["doc_id"]: r for r in quality.judge(docs).collect() if r["doc_id"] is not None}
    for doc_id, text, *_ in rows:
        if doc_id is None:
            continue
        words = [w.decode() for w in (text or "").encode().split()]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert all(got[i]["kept"] for i in range(40))
    assert not got[len(rows) - 6]["kept"] and quality.judge(empty).count() == 0


def test_small_kind_unlike_its_language_is_kept(spark):
    """Made-up texts: 300 of prose, 40 of another source with two signs a word, and one of prose's source that is mostly signs."""
    made = [(i, prose(60), "en", "prose") for i in range(300)]
    made += [(i, " ".join(f"<{w}>" for w in prose(60).split()), "en", "markup") for i in range(300, 340)]
    made.append((340, " ".join(f"{w}####" for w in prose(60).split()), "en", "prose"))
    got = quality.judge(spark.createDataFrame(made, "doc_id long, text string, lang string, source string")).where("not kept").collect()
    assert [r["doc_id"] for r in got] == [340]


def test_shards_are_even_and_keep_equal_texts(docs, rows, empty):
    got = sharding.shard_documents(docs, 3).toPandas()
    assert len(got) == len(rows)
    assert sorted(got.text_crc32) == sorted(zlib.crc32((t or "").encode()) for _, t, *_ in rows)
    assert (got.groupby("text_crc32").shard.nunique() == 1).all() or got.groupby("text_crc32")["size"].sum().max() > got["size"].sum() / 3
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.shard_documents(empty, 3).count() == 0


def test_scores_follow_the_counts(docs, rows, empty):
    model = ngram_lm.train(docs, tile_tokens=2000)
    got = ngram_lm.score(docs, model).toPandas()
    counts = Counter(w for _, t, *_ in rows for w in [*(t or "").encode().lower().split(), None])
    assert (model.n_tokens, model.n_words) == (sum(counts.values()), len(counts))
    pairs = Counter(p for _, t, *_ in rows for w in [[None, *(t or "").encode().lower().split(), None]] for p in zip(w, w[1:]))
    single = lambda w: (counts[w] + 0.1) / (model.n_tokens + 0.1 * (model.n_words + 1))
    want = []
    for _, text, *_ in rows:
        words = [None, *(text or "").encode().lower().split(), None]
        want.append(sum(math.log10(0.3 * pairs[a, b] / counts[a] + 0.7 * single(b)) for a, b in zip(words, words[1:])))
    # Probabilities are kept in 256 levels, so a token's score is a little off.
    assert np.allclose(sorted(got.score / got.n_tokens), sorted(w / n for w, n in zip(want, got.n_tokens)), atol=0.02)
    assert ngram_lm.score(empty, ngram_lm.train(empty)).count() == 0


def test_elias_fano_finds_what_it_holds():
    for top in (3, 1000, 10**6, 10**12):
        values = np.unique([pick.randint(0, top) for _ in range(500)])
        held = ngram_lm.EliasFano(*ngram_lm.EliasFano.encode(values))
        assert (held.get(np.arange(len(values))) == values).all()
        asked = np.array([*values, *(pick.randint(0, 2 * top) for _ in range(300))])
        found = held.find(asked, np.zeros(len(asked), int), np.full(len(asked), len(values)))
        assert [i if i >= 0 else None for i in found] == [dict(zip(values, range(len(values)))).get(v) for v in asked]


def test_archives_return_every_payload(spark):
    page, other = "<p>é" + prose(300), "<p>" + prose(300)
    made = [(1, "u", page, 0), (9, None, page, 0), (5, "a b", page, 0), (5, "x", "short", 0), (7, "x", "short", 0), (2, "x", None, 0), (None, "n", page, 0), (3, "u", other, 0), (3, "u", other, 0)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string, payload int")
    archives = warc.write_archives(warc.plan_records(pages), new_shared_folder(spark, "test"), "2026-01-01T00:00:00Z", archive_bytes=3000)
    got = Counter((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.read_archives(archives).collect())
    n, m = len(page.encode()), len(other.encode())
    assert got == Counter([
        (1, n, "revisit", 9), (9, n, "response", None), (5, n, "revisit", 9), (None, n, "revisit", 9), (5, 5, "response", None),
        (7, 5, "response", None), (2, 0, "response", None), (3, m, "response", None), (3, m, "response", None)])
    assert warc.read_archives(warc.write_archives(warc.plan_records(pages.limit(0)), new_shared_folder(spark, "test"), "")).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    vectors = [(i, [pick.uniform(-1, 1) for _ in range(6)], 0) for i in range(400)]
    odd = [(400, None, 0), (401, [1.0, None], 0), (402, [float("nan")] * 6, 0), (403, [1.0, 2.0], 0), (404, vectors[0][1], 0)]
    table = topk.quantized(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, rank int"))
    got = topk.top_k(table, table.where("vec_id % 50 = 0"), 5, shard_rows=150, block_rows=4).collect()
    whole = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v, _ in [*vectors, odd[4]]}
    for q in range(0, 400, 50):
        want = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q) == [(k, i, -s) for k, (s, i) in enumerate(want, 1)]
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_page_text_layout():
    page = """<title>no</title><p>Big <b>world</b><p>two<br>lines<ul><li>a<li>b<ol><li>c</ol></ul>
        <table><tr><th>Name<th>Qty<tr><td>fig &amp; nut<td>12</table><div hidden>no</div><i style="display: none">no</i><script>no</script>end"""
    assert html_text.page_text(page) == "Big world\n\ntwo\nlines\n\n- a\n- b\n  1. c\n\nName       Qty\nfig & nut  12\n\nend"
    assert html_text.page_text(None) == html_text.page_text("") == ""
    assert html_text.page_text("<div>" * 5000 + "deep") == "deep"


def test_page_text_without_head_end_and_in_drawings():
    shown = {
        "<head><title>T</title><p>Hello": "Hello",
        "<head><meta charset=utf-8>\n<style>x</style>\nHello <b>you</b>": "Hello you",
        "<head><head><noscript><link href=x></noscript><script>x</script></head><body>Hello": "Hello",
        "<head><noscript>Hello</noscript><p>you": "Hello\n\nyou",
        "If <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>.": "If x=2.",
        "<svg><title>no</title><defs/><path d='M0 0'/>no<text x=1>North</text><text>So<tspan>uth</tspan></text></svg>": "North South",
        "<svg><desc>no</desc><foreignObject><p>in</p></foreignObject></svg><svg><path><p>after": "in\n\nafter",
    }
    assert {page: html_text.page_text(page) for page in shown} == shown


def test_different_texts_without_or_with_equal_ids_stay(spark):
    texts = [prose(80) for _ in range(6)]
    made = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (1, texts[2]), (2, texts[2]), (3, texts[3]), (3, texts[4]), (3, texts[4]), (None, None), (None, "")]
    table = spark.createDataFrame(made, "doc_id long, text string")
    got = Counter((r["doc_id"], r["text"] or "") for r in corpus_pipeline.drop_near_copies(spark, table, "").collect())
    assert got == Counter([(None, texts[0]), (None, texts[1]), (1, texts[2]), (3, texts[3]), (3, texts[4]), (None, "")])


def test_stages_leave_other_columns_alone_whatever_their_names(spark, docs, empty):
    """The values of these columns are made up; their names are those that the stages use themselves."""
    names = ["text_digest", "first_id", "no_id", "fingerprint", "component", "row_key", "cut", "n_bytes", "n_removed", "kept_bytes"]
    names += ["measured_text", "kind_lang", "of_lang", "n", "n_words", "kept", "base_failed", "other_columns", "a.b"]
    clashing = {name: F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))) for name in names}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        usual = Counter(map(tuple, stage(spark, docs, "").collect()))
        after = stage(spark, docs.withColumns(clashing), "")
        assert after.columns == [*docs.columns, *names], name
        found = after.collect()
        assert Counter(tuple(r)[: len(docs.columns)] for r in found) == usual, name
        assert all([*r][len(docs.columns) :] == [f"{n}{'-' if r['doc_id'] is None else r['doc_id']}" for n in names] for r in found), name
        assert stage(spark, empty.withColumns(clashing), "").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs.withColumns(clashing), "").count() >= docs.count()


def test_width_of_the_usual_range_follows_the_documents(spark):
    """Made-up texts of four-letter words, or of two to eight letters, and one text of six-letter words in each kind."""
    even = [(i, " ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(60 + i % 9)) + "s" * (i % 40), "en", "even") for i in range(100)]
    mixed = [(i, " ".join("".join(pick.choices("abcdefgh", k=pick.choice((3, 7)) if i % 2 else 5)) + "x" * (i % 3) for _ in range(60)), "de", "mixed") for i in range(100, 200)]
    six = " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(80))
    table = spark.createDataFrame([*even, *mixed, (200, six, "en", "even"), (201, six, "de", "mixed")], "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in quality.judge(table).where("not kept").collect()] == [200]


def test_pipeline_stages_keep_columns_and_take_effect(spark, docs, empty, rows):
    table = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, table, "")
        assert after.columns == docs.columns, name
        table = spark.createDataFrame(after.collect(), docs.schema)
        assert stage(spark, empty, "").count() == 0
    ids = {r["doc_id"] for r in table.collect()}
    assert set(range(3, 40)) <= ids and not ids & {40, 41, 42, 43, 44}
    assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() >= table.count()


def test_page_text_shows_what_is_visible_and_nothing_else():
    deep = "<div>" * 600
    shown = {
        '<p title="display:none">shown': "shown",
        "<p data-x='style=display:none' class=hidden>shown": "shown",
        "<p style='color:red; DISPLAY : none'>no</p><p HIDDEN>no</p>yes": "yes",
        deep + "<div hidden><b>no</b> no</div>yes" + "</div>" * 600 + "<p>end": "yes\n\nend",
        "<div style='visibility:hidden'>no <b style='visibility:visible'>yes <i>too</i></b> no</div>": "yes too",
        "<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>": "ab     c\n1   2  3",
        "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
        "<table><tr><td>a<td rowspan=3>b<tr><td>c<tr><td>d<tr><td>e<td>f</table>": "a  b\nc\nd\ne  f",
    }
    assert {page: html_text.page_text(page) for page in shown} == shown
    assert html_text.page_text("<li><ul>" + "<b>" * 50_000 + "<li></i>" * 50_000 + "end").endswith("end")
