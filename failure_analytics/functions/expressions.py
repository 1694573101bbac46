"""Column expressions shared by every operator.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions only, so they stay inside whole-stage code generation and never
round-trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a raw log uses for "no value". Each must match a whole
# value exactly; " N/A" or "NONE" are ordinary text.
NA_TOKENS = (
    "", "N/A", "n/a", "NA", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters that count as white space when a value is stripped: those of
# Python's ``str.isspace`` (tab, line feed, vertical tab, form feed, carriage
# return, the four ASCII separators, space, next line, no-break space, Ogham
# space, the en quad to hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A number among white space: digits, sign, point and exponent marker, or infinity
# in any case. Java's parser, which Spark's cast uses, accepts more forms (1d, 1f,
# 0x1p0, NaN); of text that matches it accepts exactly the decimal and scientific
# notation, and infinity.
NUMBER_PATTERN = f"\\A[{WHITESPACE}]*([0-9+\\-.eE]+|[+-]?(?i:inf|infinity))[{WHITESPACE}]*\\z"
# The only accepted timestamp layout, yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"

PASS = "PASS"
FAIL = "FAIL"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware, no regex)."""
    return F.btrim(c, F.lit(WHITESPACE))


def _plain_number(c: Column) -> Column:
    """Whether text that Java's parser accepts is a decimal number without white space.

    It then begins with a digit, sign or point, ends with a digit or point (not
    with the d of ``1d``) and has no x (as in ``0x1p0``).
    """
    starts = (c >= F.lit("+")) & (c < F.lit(":"))
    return starts & F.substring(c, -1, 1).between(".", "9") & ~c.contains("x") & ~c.contains("X")


def parse_reading(c: Column) -> Column:
    """Double denoted by a text reading, or NULL when it is not a number.

    Accepts decimal and scientific notation and inf/infinity around white
    space; rejects forms Java would also parse, such as ``1d`` or ``0x1p0``.
    Plain numbers are cast directly; only other text is searched for a number.
    The expression is short on purpose: the JVM does not compile the code
    generated for a long one, and cleaning a log then takes three times as long.
    """
    return F.when(_plain_number(c), c).otherwise(F.regexp_extract(c, NUMBER_PATTERN, 1)).try_cast("double")


def parse_timestamp(c: Column) -> Column:
    """Zone-less timestamp for exact ``yyyy-MM-dd HH:mm:ss`` text naming a real instant."""
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def normalize_result(c: Column) -> Column:
    """Result stripped of white space and upper-cased (may still be invalid).

    Values already reading PASS or FAIL skip the strip.
    """
    return F.when(c.isin(PASS, FAIL), c).otherwise(F.upper(strip_ws(c)))


def is_fail(result: str | Column = "Result") -> Column:
    """The failure predicate on a normalised result column."""
    c = F.col(result) if isinstance(result, str) else result
    return c == F.lit(FAIL)


def rnd(x: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, as NumPy does.

    Scales, rounds to the nearest integer (ties to even) and scales back;
    adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def pct(failures: str | Column = "Failures", total: str | Column = "Total", digits: int | None = 2) -> Column:
    """Failures / Total * 100, NULL when Total is 0; rounded unless ``digits`` is None."""
    f = F.col(failures) if isinstance(failures, str) else failures
    t = F.col(total) if isinstance(total, str) else total
    raw = F.try_divide(f, t) * F.lit(100.0)
    return raw if digits is None else rnd(raw, digits)


def decimal_mean(x: str | Column, digits: int) -> Column:
    """Mean of decimal readings, rounded half to even at ``digits`` decimals.

    Summing as decimals makes the result independent of row order and
    partitioning, and ties round on the exact decimal value.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.bround(F.avg(c.cast("decimal(28,9)")), digits).cast("double")


def mean_of_hundredths(x: str | Column) -> Column:
    """Exact mean of two-decimal values as a double (aggregate).

    The values are summed as integer hundredths so the sum is exact, and the
    quotient is taken once.
    """
    c = F.col(x) if isinstance(x, str) else x
    hundredths = F.rint(c * F.lit(100.0)).cast("long")
    return F.try_divide(F.sum(hundredths).cast("double"), F.count(hundredths) * F.lit(100.0))


def rolling_mean_of_hundredths(x: str | Column, window) -> Column:
    """Mean of two-decimal values over ``window``, rounded half to even to 2 decimals.

    The window sum of integer hundredths is exact, so a mean lying exactly
    half-way between two hundredths rounds to the even one.
    """
    c = F.col(x) if isinstance(x, str) else x
    hundredths = F.rint(c * F.lit(100.0)).cast("long")
    total = F.sum(hundredths).over(window).cast("decimal(20,0)")
    n = F.count(hundredths).over(window).cast("decimal(10,0)")
    return F.bround(total / n, 0).cast("double") / F.lit(100.0)


def counts(result: str = "Result") -> list[Column]:
    """``Total`` rows and ``Failures`` among them, as aggregate columns."""
    return [
        F.count(F.lit(1)).alias("Total"),
        F.count_if(is_fail(result)).alias("Failures"),
    ]
