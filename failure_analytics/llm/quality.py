"""Quality rules whose thresholds follow the documents themselves.

Each document is measured once. Per language and source, mergeable quantile
sketches of the measures give the usual range, and a document far outside the
range of its own kind is rejected. The merged sketches of the language take
part in each range, the less the more documents the kind has. All of this runs
in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failure_analytics.llm.common import WORD_BREAK, with_others_aside, written

SYMBOLS = "[#*$%&|<>]"

COUNTS = ("n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols")

# Measure, by what it is divided, and the least spread that it is taken to have.
# The last one counts where most documents of a kind have the same value, such as
# no repeated line at all, so that small departures from it are not rejected.
MEASURES = {
    "word_length": ("word_chars", "n_words", 0.1),
    "symbols_per_word": ("n_symbols", "n_words", 0.05),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1),
    "repeated_words": ("n_repeat_words", "n_words", 0.1),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = lambda e, j: F.coalesce(e["h"] == F.get(s, j - 1)["h"], F.lit(False)) | F.coalesce(
                e["h"] == F.get(s, j + 1)["h"], F.lit(False)
            )
            return F.sort_array(F.transform(F.filter(s, twice), lambda e: e["i"]))

        def length(at: Column) -> Column:
            new = F.transform(at, lambda i, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - i, F.lit(3))))
            return F.aggregate(new, F.lit(0), lambda total, n: total + n)

        repeated = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeated, _let(_let(ordered, starts), length)).otherwise(0)

    windows = lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
    )
    return _let(_let(words, windows), covered)


def measured(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (those with a word), ``n_dup_lines`` and ``n_repeat_words``.

    They cover the whole ``text``; a null text has no words. Columns of these
    names are replaced, all others kept.
    """
    text = F.coalesce("text", F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.char_length(F.array_join(words, "")).alias("word_chars"),
            _repeat_words(words).alias("n_repeat_words"),
        )

    def lines(with_words: Column) -> Column:
        return F.struct(
            F.size(with_words).alias("n_lines"),
            (F.size(with_words) - F.size(F.array_distinct(with_words))).alias("n_dup_lines"),
        )

    found = F.struct(
        _let(F.filter(F.split(text, WORD_BREAK), lambda w: w != ""), counts).alias("words"),
        _let(F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")), lines).alias("lines"),
        (F.size(F.split(text, SYMBOLS)) - 1).alias("n_symbols"),
    )
    names = {"n_words": "words", "word_chars": "words", "n_repeat_words": "words", "n_lines": "lines", "n_dup_lines": "lines"}
    kept = docs.drop(*names, "n_symbols")
    # A one-row generator keeps the optimizer from repeating the struct for each field.
    rows = kept.select("*", F.inline(F.array(F.struct(found.alias("measured_text")))))
    values = {n: F.col(f"measured_text.{part}.{n}").cast("long") for n, part in names.items()}
    values["n_symbols"] = F.col("measured_text.n_symbols").cast("long")
    return rows.withColumns(values).drop("measured_text")


def with_verdicts(docs: DataFrame, spread: float = 4.0, language_documents: int = 200, sketch_k: int = 200) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    ``base_failed``: under 50 words, or more than half the words are in
    repeated windows. Other documents are kept when every measure lies within
    ``spread`` times the usual spread around the middle of their language and
    source: the range that leaves out a fifth of the documents on either side.
    A null language or source is a kind of its own. The limits of this range are
    blended with those of the language, which counts for as much as
    ``language_documents`` documents. As in any mixture, the distance between
    the two adds to the spread, so that a small kind unlike its language is not
    rejected as a whole.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    values = {m: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0)) for m, (a, b, _) in MEASURES.items()}
    judged = docs.drop("base_failed", "kept").withColumn("base_failed", base_failed)

    usable = judged.where("not base_failed").select("lang", "source", *(v.alias(m) for m, v in values.items()))
    kinds = usable.groupBy(F.col("lang").alias("kind_lang"), F.col("source").alias("kind_source")).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, F.lit(sketch_k)).alias(m) for m in MEASURES)
    )
    languages = kinds.groupBy(F.col("kind_lang").alias("of_lang")).agg(*(F.kll_merge_agg_double(m).alias(f"{m}_of_lang") for m in MEASURES))

    def bounds(measure: str) -> list[Column]:
        share = F.col("n") / (F.col("n") + F.lit(language_documents))
        own, common = (
            [F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.2, 0.8)] for sketch in (measure, f"{measure}_of_lang")
        )
        low, high = (share * a + (1 - share) * b for a, b in zip(own, common))
        apart = F.abs(own[0] + own[1] - common[0] - common[1]) / 2
        room = spread * (F.greatest(high - low, F.lit(MEASURES[measure][2])) + F.sqrt(share * (1 - share)) * apart)
        return [(low - room).alias(f"{measure}_least"), (high + room).alias(f"{measure}_most")]

    limits = kinds.join(languages, F.col("kind_lang").eqNullSafe(F.col("of_lang"))).select(
        "kind_lang", "kind_source", *(c for m in MEASURES for c in bounds(m))
    )
    same_kind = F.col("lang").eqNullSafe(F.col("kind_lang")) & F.col("source").eqNullSafe(F.col("kind_source"))
    inside = ~F.col("base_failed")
    for measure, value in values.items():
        inside &= F.coalesce(value.between(F.col(f"{measure}_least"), F.col(f"{measure}_most")), F.lit(False))
    return judged.join(limits, same_kind, "left").withColumn("kept", inside).select(*judged.columns, "kept")


def judge(docs: DataFrame, spread: float = 4.0) -> DataFrame:
    """Measure every document once, then add the verdicts. Needs ``text``, ``lang`` and ``source``.

    Repeated rows are judged alike and all stay; an empty table gives an empty
    one. Extra columns are kept, but for those with the names of results.
    """
    judged = lambda d: with_verdicts(written(measured(d), "quality"), spread)
    return with_others_aside(docs, ["text", "lang", "source"], judged, [*COUNTS, "base_failed", "kept"])
