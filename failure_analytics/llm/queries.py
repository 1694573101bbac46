"""One function per corpus job: ``(spark, folder)`` to a result table.

The jobs read ``documents``, ``pages`` or ``embeddings`` in the folder (two of them
``benchmark`` or ``labels`` as well) and cover every row and every whole text. Texts, ids and payloads are reduced to digests
here; the operators in this package return them in full.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failure_analytics.llm import (
    byte_bpe, filter_audit, html_text, lexical_search, license_scan, ngram_lm, packing, quality, repeated_spans, sharding, simhash, topk, warc,
)
from failure_analytics.llm.common import new_shared_folder, read_table, written


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed web archives and list what the archives hold."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = warc.plan_records(read_table(spark, folder, "pages"))
    archives = warc.write_archives(records, new_shared_folder(spark, "archives"), date)
    return warc.read_archives(archives).drop("payload", "url")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents' tokens into as few 2048-token sequences as possible."""
    pieces = packing.tokenize_pieces(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints over three-word shingles differ in at most two bits."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), words=3, max_bits=2)


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut strings of 100 bytes that occurred earlier in the corpus from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = repeated_spans.remove_repeats(docs, length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def byte_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level tokens and decode them again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a language model learnt from nine tenths of them.

    Documents whose ``doc_id``, as text, has a CRC-32 divisible by ten are held out.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0)
    model = ngram_lm.train(docs.where("not held_out"))
    return ngram_lm.score(docs, model).withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it by the usual range of its language and source."""
    docs = quality.measured(read_table(spark, folder, "documents")).drop("text", "n_chars")
    return quality.with_verdicts(written(docs, "quality")).drop("lang", "source")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to eight shards of nearly equal size; the split balances bytes."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), shards=8).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector, the five others with the largest inner products."""
    vectors = written(topk.quantized(read_table(spark, folder, "embeddings")), "vectors")
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def visible_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages")).drop("html")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match each benchmark item, to find passages that leaked into the corpus."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
