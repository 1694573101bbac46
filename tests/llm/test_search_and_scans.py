"""Ranked search, filter audit and licence scan against brute force, on small made-up rows with odd cases among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from failure_analytics.llm import filter_audit, lexical_search, license_scan, queries
from tests.conftest import data_folder

DOCS = "doc_id long, text string, source string, part string, n_words long, score string, size int"
ITEMS = "item_id long, text string, rank int"
LABELS = "doc_id long, quality int, toxic int, part int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
pick = random.Random(11)
WORDS = ["".join(pick.choices("abcdefgéß9", k=pick.randint(1, 7))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(pick.choices(WORDS, weights=[1 / (i + 1) for i in range(300)], k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, copies, notices, shouting, signs, nulls, repeats and a long text."""
    texts = [prose(pick.randint(5, 400)) for _ in range(300)]
    texts += [texts[0]] * 4 + ["", None, " \n", "ONE", "A B\x85C 漢字 İ x_y", "#" * 9, "SHOUT " * 300, "same " * 300, prose(20_000)]
    texts += [
        "x Licensed under CC-BY 4.0. All rights\nreserved! All rights reserved",
        "Licensed under the GNU General Public License, version 3.",
        license_scan.NOTICES[11].text.upper(), "general public licence", "all rights rights reserved cc cc by", "the mit license",
    ]
    made = [(i, t, f"s{i % 3}" if i % 7 else None, "p", 1, "z", 2) for i, t in enumerate(texts)]
    return [*made, (1000, texts[5], "", None, None, None, None), (None, texts[5], "s1", None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.mark.parametrize("leaf,tree_terms,block_bytes", [(128, 4_000_000, 32 << 20), (2, 900, 400)])
def test_search_equals_brute_force(spark, docs, rows, monkeypatch, leaf, tree_terms, block_bytes):
    monkeypatch.setattr(lexical_search, "TREE_TERMS", tree_terms)
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    items = [(i, prose(pick.randint(1, 40)), 1) for i in range(12)]
    items += [(12, rows[5][1], 1), (12, rows[5][1], 1), (13, "unheard of", 1), (14, None, 1), (15, "", 1), (None, "漢字 " + WORDS[3], 1), (16, WORDS[0], 1), (16, WORDS[1], 1)]
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    held = [(r[0], Counter(terms(r[1]))) for r in rows]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    asked: dict = {}
    for item_id, text, _ in {*items}:
        asked.setdefault(item_id, Counter()).update(terms(text))
    want = set()
    for item_id, item in asked.items():
        found = []
        for doc_id, c in held:
            m = 100 - 25 + 25 * c.total() * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            score = sum(k * weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in item.items() if c[t])
            if score > 0:
                found.append((-score, math.inf if doc_id is None else doc_id))
        want |= {(item_id, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(found)[:20], 1)}
    table = spark.createDataFrame(items, ITEMS)
    got = lexical_search.rank_documents(docs, table).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert lexical_search.rank_documents(docs.limit(0), table).count() == lexical_search.rank_documents(docs, table.limit(0)).count() == 0


def test_audit_equals_brute_force(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 5000)
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 1000, 3)}
    first: dict = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(math.inf if doc_id is None else doc_id, first.get(text or "", math.inf))
    parts: dict = {}
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < (math.inf if doc_id is None else doc_id),
        }
        parts.setdefault(source or "", []).append(({f for f in failed if failed[f]}, *labels.get(doc_id, (0, 0))))
    want = set()
    for part, found in parts.items():
        steps, removed = {}, Counter()
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                left = [x for x in found if not x[0] & set(order[: step - 1])]
                lost = [x for x in left if name in x[0]]
                fails = sum(name in x[0] for x in found)
                steps[order, step] = (len(left) - len(lost), len(lost), fails - len(lost), sum(x[0] == {name} for x in found), sum(x[1] for x in lost), sum(x[2] for x in lost))
                removed[name] += len(lost)
        want |= {(part, order, step, *counts, removed[order[step - 1]]) for (order, step), counts in steps.items()}
    table = spark.createDataFrame([(i, *x, 0) for i, x in labels.items()] + [(None, 1, 1, 0), (3, None, None, 0)], LABELS)
    got = filter_audit.audit_filters(docs, table).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert filter_audit.audit_filters(docs.limit(0), table).count() == 0


@pytest.mark.parametrize("code", [F.xxhash64, F.length])  # many words share a length
def test_matrix_counts_every_word_in_one_column(docs, monkeypatch, code):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 5000)
    texts = docs.selectExpr("doc_id", "part", "coalesce(text, '') as text")
    matrix = filter_audit.document_term_matrix(texts, code)
    word = {r["code"]: r["word"] for r in filter_audit.dictionary(matrix).collect()}
    assert len(set(word.values())) == len(word) == filter_audit.dictionary(matrix).count()
    got = Counter()
    for shard in matrix.collect():
        columns, counts = (filter_audit._numbers(shard[c], shard["row_ends"][-1]).tolist() for c in ("columns", "counts"))
        for doc_id, a, b in zip(shard["ids"], [0, *shard["row_ends"]], shard["row_ends"]):
            got[doc_id, frozenset(zip((word[shard["codes"][c]] for c in columns[a:b]), counts[a:b]))] += 1
    split = lambda text: [w.decode() for w in text.encode().split()]
    assert got == Counter((r["doc_id"], frozenset(Counter(split(r["text"])).items())) for r in texts.collect())


def test_notices_equal_brute_force(docs, rows):
    got = license_scan.scan_licenses(docs)
    assert {"doc_id", "text", "source", "part", "size"} < set(got.columns)
    results = Counter()
    for _, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        joined = f" {' '.join(words)} "
        starts = [i for phrase in license_scan.BASE_PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        base = {label for phrase, label in license_scan.BASE_PHRASES.items() if f" {phrase} " in joined}
        every = base | {n.label for n in license_scan.NOTICES if all(f" {p} " in joined for p in n.key_phrases)}
        results[text, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(every))] += 1
    columns = ["text", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels"]
    assert Counter(map(tuple, got.select(columns).collect())) == results
    score = {r["text"]: r["score"] for r in got.collect()}
    assert score[license_scan.NOTICES[11].text.upper()] == 1 and score["the mit license"] == 3 / 5 and score["general public licence"] == score[None] == 0
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_key_phrases_stand_in_their_notices():
    for notice in license_scan.NOTICES:
        assert all(f" {phrase} " in f" {notice.text} " for phrase in notice.key_phrases), notice.label


def test_jobs_return_whole_results(spark):
    folder = data_folder("sf0.001")
    found = queries.search_benchmark(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.groupBy("item_id").count().where("count > 20").isEmpty()
    sources = spark.read.parquet(f"{folder}/documents.parquet").select("source").distinct().count()
    assert queries.audit_filters(spark, folder).count() == 600 * sources
    assert queries.scan_licenses(spark, folder).count() == 200
