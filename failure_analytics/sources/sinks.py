"""Table sinks: Parquet and headered CSV folders, replaced on every write."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV layout of written tables: a header row, timestamps as yyyy-MM-dd
# HH:mm:ss and values kept verbatim (no trimming of outer white space). Spark's
# CSV defaults write an empty string as a quoted empty field ("") and NULL as
# an unquoted empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
}
# Reading it back: an unquoted empty field becomes the null marker (a control
# character no logged value contains) and so NULL; a quoted empty field stays ''.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "nullValue": "\u0001", "emptyValue": "", "multiLine": "true"}


def write_table(df: DataFrame, path: str, format: str = "parquet") -> str:
    """Write ``df`` to the folder ``path``, replacing any earlier content.

    A rerun after a failed write replaces the partial output, so a folder never
    holds the rows of two runs. The earlier content is deleted before the new
    content is complete; readers that must not see the gap need a new folder
    for each run.
    """
    writer = df.write.mode("overwrite")
    if format == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif format == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported table format: {format}")
    return path


def read_table(spark: SparkSession, path: str, format: str = "parquet", schema=None) -> DataFrame:
    """Read a folder written by :func:`write_table`."""
    if format == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    return spark.read.parquet(path)


def row_counts(spark: SparkSession, tables: Iterable[tuple], with_format: bool = False) -> DataFrame:
    """One row per written folder with the number of rows it holds.

    ``tables`` holds ``(name, path)`` or ``(name, format, path)`` tuples. The
    counts are read back from the written folders (for Parquet from the file
    footers), so they describe what was actually stored.
    """
    parts = []
    for entry in tables:
        if with_format:
            name, fmt, path = entry
        else:
            (name, path), fmt = entry, "parquet"
        counted = read_table(spark, path, fmt).groupBy().count()
        cols = [F.lit(name).alias("Table_Name")]
        if with_format:
            cols.append(F.lit(fmt).alias("Format"))
        cols.append(F.col("count").cast("long").alias("Row_Count"))
        parts.append(counted.select(*cols))
    if not parts:
        schema = "Table_Name string, Format string, Row_Count bigint" if with_format else "Table_Name string, Row_Count bigint"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
