"""Helpers the corpus operators share: input tables, written intermediate tables, bounded memos."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failure_analytics.plans.inputs import scratch_folder, table_path

# Words are maximal runs of bytes other than ASCII white space (0x20, 0x09-0x0D).
# bytes.split() without arguments splits at exactly these.
WORD_BREAK = "[\\x20\\x09-\\x0D]+"

# With this, Spark deletes the shuffle files of a query when it ends, not when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Where the tables that this process has written lie.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def new_shared_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder that every executor sees, deleted when the session's JVM ends."""
    path = scratch_folder(spark, job)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return str(fs.makeQualified(folder).toString())


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage: what follows neither recomputes ``df`` nor depends
    on the executors that computed it. What was shuffled for it is deleted.
    """
    spark = df.sparkSession
    path = new_shared_folder(spark, job) + "/table"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def forget(table: DataFrame) -> None:
    """Delete what :func:`written` stored for this table, once nothing reads it any more."""
    path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def with_others_aside(
    docs: DataFrame, used: Iterable[str], work: Callable[[DataFrame], DataFrame], results: Iterable[str] = ()
) -> DataFrame:
    """What ``work`` makes of the ``used`` columns, with all other columns of ``docs`` beside it.

    The others travel in one struct, so no helper column of ``work`` can clash
    with them. ``results`` are the columns that it adds; they replace columns of
    the same names.
    """
    used, results = {u.lower() for u in used}, list(results)
    kept = [c for c in docs.columns if c.lower() not in {r.lower() for r in results}]
    column = {c: F.col("`" + c.replace("`", "``") + "`") for c in kept}
    others = [column[c] for c in kept if c.lower() not in used]
    aside = [F.struct(*others).alias("other_columns")] if others else []
    done = work(docs.select(*(column[c] for c in kept if c.lower() in used), *aside))
    back = (column[c] if c.lower() in used else F.col("other_columns")[c].alias(c) for c in kept)
    return done.select(*back, *results)


class Memo(dict):
    """Remembers what ``make`` returned for the keys asked for lately.

    It holds at most twice ``limit`` keys: once full, it starts anew, and takes
    back from the keys before whatever is asked for again. Workers live on
    between tasks, so ``limit`` should keep a memo to a few megabytes.
    """

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit, self.before = make, limit, {}

    def __missing__(self, key):
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value
