"""Repair of device and batch IDs that were misspelt or not logged."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import strip_ws
from failure_analytics.operators.cleaning import CLEAN_COLUMNS

# Parts over which the runs of one device are spread when its batch is looked up.
LOOKUP_PARTS = 32


def _with_lookup_keys(clean: DataFrame) -> DataFrame:
    """``clean`` with each run's repaired device ID and the part it is looked up in."""
    device = F.nullif(F.translate(strip_ws(F.col("Device_ID")), ascii_lowercase, ascii_uppercase), F.lit(""))
    part = F.pmod(F.xxhash64("Timestamp", "Test_Name", "Execution_Time"), F.lit(LOOKUP_PARTS))
    return clean.withColumns({"_device": device, "_part": part})


def device_batches(clean: DataFrame) -> DataFrame:
    """The batch of each device that has runs without one, if all its other runs agree on it.

    One row per device and lookup part, for :func:`repair_ids`.
    """
    return (
        _with_lookup_keys(clean)
        .where(F.col("_device").isNotNull())
        .groupBy("_device")
        .agg(F.min("Batch_ID").alias("_batch"), F.max("Batch_ID").alias("_other"), F.count_if(F.col("Batch_ID").isNull()).alias("_missing"))
        .where((F.col("_batch") == F.col("_other")) & (F.col("_missing") > 0))
        .select("_device", "_batch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LOOKUP_PARTS - 1).cast("long"))).alias("_part"))
    )


def repair_ids(clean: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """The clean log with device IDs in one spelling and missing batch IDs filled in.

    ``Device_ID`` loses outer white space and gets upper-case letters; nothing
    left means NULL. A missing ``Batch_ID`` is taken from the device's other
    runs if all that have one agree. ``Device_Repaired`` and ``Batch_Repaired``
    tell whether the ID differs from the logged one. Every row stays.

    To repair a log in parts, give the :func:`device_batches` of the whole log.
    """
    log = _with_lookup_keys(clean)
    known = device_batches(clean) if batches is None else batches
    batch = F.coalesce("Batch_ID", "_batch")
    repaired = {"Device_ID": F.col("_device"), "Batch_ID": batch}
    return log.join(known, ["_device", "_part"], "left").select(
        *[repaired[c].alias(c) if c in repaired else F.col(c) for c in CLEAN_COLUMNS],
        (~F.col("Device_ID").eqNullSafe(F.col("_device"))).alias("Device_Repaired"),
        (~F.col("Batch_ID").eqNullSafe(batch)).alias("Batch_Repaired"),
    )
