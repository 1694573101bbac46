"""A stored clean log that grows by deliveries and holds every run once.

A load writes only what is new, below its own ``Load=<id>`` folders:

- ``runs``: the runs that no earlier load brought, in one folder per month;
- ``daily_rates``: the failure rates of the days that these runs fall on;
- ``loads``: the load's id, written last. Folders of a load that stopped
  midway have no entry there and are never read, so it can simply be rerun.

Loads into one store must not overlap in time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import counts, pct
from failure_analytics.operators.cleaning import CLEAN_COLUMNS, CLEAN_SCHEMA
from failure_analytics.plans.inputs import is_directory

RATE_SCHEMA = "Date date, Total bigint, Failures bigint, Failure_Rate_Pct double, Previous_Rate_Pct double"


def _finished_loads(spark: SparkSession, store: str) -> list[str]:
    """Ids of the finished loads, one for each delivery so far, oldest first."""
    if not is_directory(spark, f"{store}/loads"):
        return []
    return sorted(row["Load"] for row in spark.read.schema("Load string").parquet(f"{store}/loads").collect())


def _read(spark: SparkSession, store: str, table: str, schema: str, loads: list[str]) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], f"{schema}, Load string")
    return spark.read.schema(f"{schema}, Load string").parquet(f"{store}/{table}").where(F.col("Load").isin(loads))


def stored_runs(spark: SparkSession, store: str) -> DataFrame:
    """The stored clean log: every run once, with the ``Month`` it is filed under."""
    return _read(spark, store, "runs", f"{CLEAN_SCHEMA}, Month date", _finished_loads(spark, store)).drop("Load")


def _latest_rates(spark: SparkSession, store: str) -> DataFrame:
    """The last written rate of each day, with the load that wrote it."""
    rates = _read(spark, store, "daily_rates", RATE_SCHEMA, _finished_loads(spark, store))
    latest = Window.partitionBy("Date").orderBy(F.desc("Load"))
    return rates.withColumn("_age", F.row_number().over(latest)).where("_age = 1").drop("_age")


def daily_rates(spark: SparkSession, store: str) -> DataFrame:
    """Failure rate of every day in the store, and what it was before the last load that brought new runs.

    ``Previous_Rate_Pct`` is NULL for a day that had no run before that load.
    """
    rates = _latest_rates(spark, store)
    last = rates.agg(F.max("Load").alias("_last"))
    previous = F.when(F.col("Load") == F.col("_last"), F.col("Previous_Rate_Pct")).otherwise(F.col("Failure_Rate_Pct"))
    return (
        rates.crossJoin(F.broadcast(last))
        .select("Date", "Total", "Failures", "Failure_Rate_Pct", previous.alias("Previous_Rate_Pct"))
        .orderBy("Date")
    )


def _fingerprint() -> list[Column]:
    """128 bits that stand for a run's ten columns, so that stored runs need not be shuffled whole."""
    values = [*CLEAN_COLUMNS, *(F.col(c).isNull() for c in CLEAN_COLUMNS)]  # a hash passes over NULL
    return [F.xxhash64(*values).alias("_low"), F.xxhash64(F.lit(1), *values).alias("_high")]


def load_delivery(clean: DataFrame, store: str) -> None:
    """Add the runs of a cleaned delivery that the store lacks, and correct the rates of their days.

    Runs are compared in all ten columns, within the delivery and, by 128-bit
    fingerprints, with the stored months that it touches; other months are not
    read. Loading a delivery again adds nothing.
    """
    spark = clean.sparkSession
    loads = _finished_loads(spark, store)
    load = f"{len(loads) + 1:08d}-{uuid.uuid4().hex[:8]}"
    month = F.trunc("Timestamp", "month")

    new = clean.select(*CLEAN_COLUMNS).distinct()
    if loads:
        months = [row[0] for row in clean.select(month).distinct().collect()]  # as many as the calendar has
        known = stored_runs(spark, store).where(F.col("Month").isin(months)).select(*_fingerprint())
        new = new.select("*", *_fingerprint()).join(known, ["_low", "_high"], "left_anti").select(*CLEAN_COLUMNS)
    # Written as they lie: dealing the runs out by month would shuffle the delivery once more.
    new.withColumn("Month", month).write.partitionBy("Month").parquet(f"{store}/runs/Load={load}")

    added = (
        _read(spark, store, "runs", f"{CLEAN_SCHEMA}, Month date", [load])
        .groupBy(F.to_date("Timestamp").alias("Date"))
        .agg(*counts())
    )
    before = _latest_rates(spark, store).select(
        "Date", F.col("Total").alias("_total"), F.col("Failures").alias("_failures"), F.col("Failure_Rate_Pct").alias("Previous_Rate_Pct")
    )
    total = F.col("Total") + F.coalesce("_total", F.lit(0))
    failures = F.col("Failures") + F.coalesce("_failures", F.lit(0))
    rates = added.join(before, "Date", "left").select(
        "Date", total.alias("Total"), failures.alias("Failures"), pct(failures, total).alias("Failure_Rate_Pct"), "Previous_Rate_Pct"
    )
    rates.coalesce(1).write.parquet(f"{store}/daily_rates/Load={load}")  # one row a day
    spark.range(1).select(F.lit(load).alias("Load")).coalesce(1).write.mode("append").parquet(f"{store}/loads")
