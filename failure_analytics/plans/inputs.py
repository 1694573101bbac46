"""The input tables of an analysis run and where a run keeps its output."""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from failure_analytics.operators.cleaning import clean_logs
from failure_analytics.sources.logs import read_bin_edges, read_logs, read_taxonomy, read_valid_ranges

# Session settings read by the jobs. The output folder defaults to a folder
# below the SQL warehouse; scratch tables and stream checkpoints go below
# spark.checkpoint.dir (the cluster's shared checkpoint location).
OUTPUT_DIR_CONF = "spark.failure_analytics.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass
class LogTables:
    """The raw test log and the three rule tables of one analysis."""

    raw: DataFrame
    taxonomy: DataFrame | None = None
    valid_ranges: DataFrame | None = None
    bin_edges: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, log_table: str = "test_logs") -> "LogTables":
        """Load ``<folder>/<name>.parquet`` for the log and each rule table.

        The log must exist (reading it fails otherwise, before anything is
        written); a missing rule table falls back to the built-in defaults.
        """
        raw = read_logs(spark, table_path(folder, log_table))
        return cls._with_rules(spark, raw, folder)

    @classmethod
    def from_csv(cls, spark: SparkSession, log_path: str, folder: str) -> "LogTables":
        """The log from the headered CSV files in ``log_path``, the rule tables from ``folder``."""
        return cls._with_rules(spark, read_logs(spark, log_path, "csv"), folder)

    @classmethod
    def _with_rules(cls, spark: SparkSession, raw: DataFrame, folder: str) -> "LogTables":
        def optional(name, reader):
            path = table_path(folder, name)
            return reader(spark, path) if _exists(spark, path) else None

        return cls(
            raw=raw,
            taxonomy=optional("error_taxonomy", read_taxonomy),
            valid_ranges=optional("valid_ranges", read_valid_ranges),
            bin_edges=optional("bin_edges", read_bin_edges),
        )

    @cached_property
    def clean(self) -> DataFrame:
        """The clean log, as a lazy plan over the raw log."""
        return clean_logs(self.raw, self.valid_ranges)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a directory on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def output_root(spark: SparkSession) -> str:
    """Folder for job output: the configured output folder, else ``<warehouse>/failure_analytics``."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/failure_analytics"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    Falls back to the SparkContext checkpoint directory, and then to a folder
    below the output root, so a session without either still works.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    return output_root(spark) + "/_checkpoints"


def job_folder(spark: SparkSession, job: str, source_folder: str) -> str:
    """Stable folder of ``job`` for the tables in ``source_folder``; no other source shares it."""
    source = source_folder.rstrip("/")
    key = hashlib.sha256(source.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{os.path.basename(source)}-{key}/{job}"


def run_folder(spark: SparkSession, job: str, source_folder: str) -> str:
    """A new output folder for one run of ``job``, so that results of earlier runs stay readable."""
    return f"{job_folder(spark, job, source_folder)}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark)}/failure_analytics/{job}-{uuid.uuid4().hex}"
