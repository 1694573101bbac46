"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept. Stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failure_analytics.llm import packing, quality, repeated_spans, simhash
from failure_analytics.llm.common import read_table, with_others_aside, written
from failure_analytics.llm.queries import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    A null text has no words and goes. Repeated rows stay or go together, and
    extra columns stay as they are, whatever their names.
    """
    good = lambda d: quality.judge(d).where("kept")
    return with_others_aside(docs, ["text", "lang", "source"], good)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest ``doc_id``.

    Documents without an id stay unless their group has one with an id; of a
    group without ids one stays. Different texts stay even if they share an id.
    """
    return simhash.without_near_duplicates(docs, words=3, max_bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages that occurred in an earlier document; drop documents of which nothing is left.

    A character that a cut would split goes as a whole. ``n_chars`` follows the text.
    Null and empty texts stay. Repeated rows keep the same text, and other
    columns stay as they are, whatever their names.
    """
    return with_others_aside(docs, ["doc_id", "text", "n_chars"], _cut)


def _cut(docs: DataFrame) -> DataFrame:
    cut = repeated_spans.remove_repeats(docs, length=100, as_text=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_bytes")).otherwise(F.col("text"))
    left = cut.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return left


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2048 tokens.

    A null or empty text is one closing token. Repeated rows are packed as often
    as they occur, and other columns are ignored.
    """
    return packing.pack(packing.tokenize_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
