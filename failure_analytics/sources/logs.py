"""Scans of the raw test log and of the rule tables the analysis applies."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failure_analytics.functions.expressions import NA_TOKENS

# Header names of the raw log, in logging order.
LOG_COLUMNS = (
    "Timestamp", "Device_ID", "Batch_ID", "Test_Name", "Voltage",
    "Temperature", "Frequency", "Result", "Error_Code", "Execution_Time",
)
# The four numeric readings of a test execution.
READINGS = ("Voltage", "Temperature", "Frequency", "Execution_Time")

# Inclusive valid bounds of each reading, used when no valid_ranges table is given.
DEFAULT_VALID_RANGES = {
    "Voltage": (0.5, 2.0),
    "Temperature": (-40.0, 150.0),
    "Frequency": (0.5, 5.0),
    "Execution_Time": (0.0, 10000.0),
}

# Default failure taxonomy: exact error code -> failure category. The code's
# letter does not decide the category; unlisted codes are "Unknown".
DEFAULT_TAXONOMY = {
    "ERR_T01": "Timing Failure",
    "ERR_T02": "Timing Failure",
    "ERR_T03": "Timing Failure",
    "ERR_V01": "Overcurrent",
    "ERR_V02": "Overcurrent",
    "ERR_B01": "Thermal Issue",
    "ERR_B02": "Thermal Issue",
    "ERR_B03": "Data Corruption",
    "ERR_S01": "Thermal Issue",
    "ERR_S02": "Data Corruption",
    "ERR_D01": "Data Corruption",
    "ERR_D02": "Data Corruption",
    "ERR_F01": "Timing Failure",
    "ERR_F02": "Overcurrent",
    "ERR_L01": "Overcurrent",
    "ERR_L02": "Thermal Issue",
    "ERR_P01": "Data Corruption",
    "ERR_P02": "Overcurrent",
}
UNKNOWN_CATEGORY = "Unknown"

# Default bin edges of the failure-rate breakdowns; bin i is (e[i], e[i+1]].
DEFAULT_BIN_EDGES = {
    "Temperature": [20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0, 90.0, 100.0, 110.0, 120.0],
    "Voltage": [0.7, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3, 1.4, 1.5],
    "Execution_Time": [0.0, 50.0, 100.0, 150.0, 200.0, 250.0, 300.0, 350.0],
}

# What a column reads as in a Parquet file that lacks it: the column's default value, a text no log holds.
ABSENT = "\u0001no such column\u0001"
_DEFAULT = {"EXISTS_DEFAULT": f"'{ABSENT}'"}

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LOG_COLUMNS])
# For reading many files: a file without one of the columns is then noticed.
FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True, _DEFAULT) for c in LOG_COLUMNS])

# Headered CSV as loggers write it: fields with commas, quotes or line breaks stand in quotes, inner ones doubled.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "inferSchema": "false"}


def select_log_columns(df: DataFrame) -> DataFrame:
    """Pick the ten log columns by header name as text, NA tokens turned into NULL.

    Columns are bound by name, never by position, so a reordered file reads
    correctly; extra columns are dropped and a missing one is an error.
    """
    missing = [c for c in LOG_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"raw test log lacks required column(s): {', '.join(missing)}")
    return df.select(*[_value(c).alias(c) for c in LOG_COLUMNS])


def _value(name: str) -> Column:
    """The column's text, NULL for an NA token, an error for a file without the column."""
    c = F.col(name).cast("string")
    absent = F.raise_error(F.lit(f"a file of the raw test log lacks required column(s): {name}"))
    return F.when(~c.isin(*NA_TOKENS, ABSENT), c).when(c == ABSENT, absent.cast("string"))


def _read_csv_files(spark: SparkSession, path: str, options: dict) -> DataFrame:
    """All CSV files below ``path``, each bound by its own header.

    The headers are read first, so a file without a required column fails before
    any work is done. Files with equal headers are then read together.
    """
    files = [row["path"] for row in spark.read.format("binaryFile").load(path).select("path").collect()]
    if not files:
        raise FileNotFoundError(f"no CSV files in {path}")
    header = lambda file: tuple(spark.read.options(**options).csv(file).columns)
    alike = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, columns in zip(files, pool.map(header, files)):
            alike[columns].append(file)
    parts = [select_log_columns(spark.read.options(**options).csv(group)) for group in alike.values()]
    return reduce(DataFrame.unionByName, parts)


def read_logs(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    """Scan a raw test log (Parquet by default, or headered CSV) as text columns.

    Every value stays verbatim text except exact NA tokens, which become NULL.
    ``path`` is a file or a folder of files. Each file is bound by its own column
    names or header, whatever their order; a file that lacks one of the ten
    columns is an error. CSV fields may hold quoted line breaks, so a CSV file is
    read by one task: deliver large logs in many files.
    """
    if format == "csv":
        return _read_csv_files(spark, path, CSV_OPTIONS | options)
    reader = spark.read.format(format).options(**options)
    found = reader.load(path)
    if format == "parquet" and all(f.dataType == T.StringType() for f in found.schema if f.name in LOG_COLUMNS):
        select_log_columns(found)  # fails at once if the first file lacks a column
        found = reader.schema(FILE_SCHEMA).load(path)
    return select_log_columns(found)


def read_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """The error taxonomy table: ``Error_Code``, ``Failure_Category``."""
    return spark.read.parquet(path).select("Error_Code", "Failure_Category")


def read_valid_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The valid-range table: ``Column_Name``, ``Min_Value``, ``Max_Value``."""
    return spark.read.parquet(path).select("Column_Name", "Min_Value", "Max_Value")


def read_bin_edges(spark: SparkSession, path: str) -> DataFrame:
    """The bin-edge table: ``Column_Name``, ``Edges`` (ascending doubles)."""
    return spark.read.parquet(path).select("Column_Name", "Edges")


def default_taxonomy(spark: SparkSession) -> DataFrame:
    """The default taxonomy as a DataFrame."""
    return spark.createDataFrame(list(DEFAULT_TAXONOMY.items()), "Error_Code string, Failure_Category string")


def default_valid_ranges(spark: SparkSession) -> DataFrame:
    """The default valid ranges as a DataFrame."""
    rows = [(k, float(lo), float(hi)) for k, (lo, hi) in DEFAULT_VALID_RANGES.items()]
    return spark.createDataFrame(rows, "Column_Name string, Min_Value double, Max_Value double")


def default_bin_edges(spark: SparkSession) -> DataFrame:
    """The default bin edges as a DataFrame."""
    rows = [(k, [float(e) for e in v]) for k, v in DEFAULT_BIN_EDGES.items()]
    return spark.createDataFrame(rows, "Column_Name string, Edges array<double>")
