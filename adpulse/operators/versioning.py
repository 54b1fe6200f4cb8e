"""Versioned tables on plain Parquet.

A change is appended as rows carrying ``_version``, ``_committed_at``,
``_operation``, ``_note`` and ``_deleted``; nothing already written is ever
rewritten, so every older version stays readable.  Reading version ``v`` keeps
``_version <= v`` (a pushed-down filter), takes the newest row per key, and
drops deleted rows.  On a cluster with a table-format catalog, Spark's own
``MERGE INTO`` and ``VERSION AS OF`` take this role.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.session import checkpointed

VERSION_COLUMNS = ["_version", "_committed_at", "_operation", "_note", "_deleted"]
_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_sequence(values: DataFrame, col: str, name: str = "seq") -> DataFrame:
    """Number the distinct values of ``col`` 1, 2, ... in ascending order, without a one-task window.

    The distinct values are range-partitioned and sorted; each row's position
    inside its partition comes from ``monotonically_increasing_id`` and the
    partition's offset from a table with one row per partition.  The numbered
    rows are checkpointed so every later read sees the same numbers.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
    tagged = checkpointed(distinct.withColumn("_id", F.monotonically_increasing_id()))
    tagged = tagged.withColumns({
        "_part": F.shiftright("_id", _POS_BITS),
        "_pos": F.col("_id").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
    })
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted values: a bounded table, safe to broadcast.
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(col, (F.col("_offset") + F.col("_pos") + 1).alias(name))


def commits_from_column(df: DataFrame, key: str, commit_col: str = "updated_at") -> DataFrame:
    """History derived from a table whose each distinct ``commit_col`` value is one commit.

    Rows with a NULL or empty key are ignored.  Adds ``_version`` (1-based, by
    commit time), ``_committed_at``, ``_operation`` ('append' when every key of
    the commit is new, else 'upsert'), ``_note`` and ``_deleted``.
    """
    rows = df.where(F.col(key).isNotNull() & (F.col(key) != ""))
    versions = dense_sequence(rows, commit_col, "_version")
    first_seen = rows.groupBy(key).agg(F.min(commit_col).alias("_first"))
    per_version = (
        rows.select(key, commit_col).distinct()
        .join(first_seen, key)
        .groupBy(commit_col)
        .agg(F.count(F.lit(1)).alias("_keys"), F.count_if(F.col("_first") == F.col(commit_col)).alias("_new_keys"))
        .withColumn("_operation", F.when(F.col("_keys") == F.col("_new_keys"), "append").otherwise("upsert"))
        .select(commit_col, "_operation")
    )
    return (
        rows.join(versions, commit_col).join(per_version, commit_col)
        .withColumns({"_committed_at": F.col(commit_col), "_note": F.lit(None).cast("string"), "_deleted": F.lit(False)})
    )


def latest_rows(history: DataFrame, key: str, version: int | None = None, until: Column | None = None) -> DataFrame:
    """Contents as of ``version`` (or of the last commit at or before ``until``): newest live row per key."""
    rows = history
    if version is not None:
        rows = rows.where(F.col("_version") <= F.lit(int(version)))
    if until is not None:
        rows = rows.where(F.col("_committed_at") <= until)
    cols = [c for c in history.columns if c not in VERSION_COLUMNS]
    newest = (
        rows.groupBy(key)
        # Rows tied on version and time are told apart by their values, so every read picks the same one.
        .agg(F.max_by(F.struct(*cols, "_deleted"), F.struct("_version", "_committed_at", *cols)).alias("_row"))
        .where(~F.col("_row._deleted"))
    )
    return newest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def version_count(history: DataFrame) -> int:
    """Number of versions (one scalar brought to the driver)."""
    return int(history.agg(F.coalesce(F.max("_version"), F.lit(0))).first()[0])


def read_version(history: DataFrame, key: str, version: int) -> DataFrame:
    """The table at ``version``; an unknown version is an error, not an empty result."""
    n = version_count(history)
    if not 1 <= int(version) <= n:
        raise ValueError(f"unknown version {version}; the table has versions 1..{n}")
    return latest_rows(history, key, version=version)


def table_history(history: DataFrame, key: str) -> DataFrame:
    """One row per version: number, commit time, operation, rows written and keys new in it."""
    first = history.groupBy(key).agg(F.min("_version").alias("_first_version"))
    new_keys = first.groupBy(F.col("_first_version").alias("_version")).agg(F.count(F.lit(1)).alias("new_keys"))
    per = history.groupBy("_version", "_committed_at", "_operation").agg(F.count(F.lit(1)).alias("records"))
    return per.join(new_keys, "_version", "left").select(
        F.col("_version").cast("bigint").alias("version"), F.col("_committed_at").alias("committed_at"),
        F.col("_operation").alias("operation"), "records",
        F.coalesce("new_keys", F.lit(0).cast("bigint")).alias("new_keys"))


class VersionedTable:
    """An append-only versioned Parquet dataset at ``path`` keyed on ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path)
            return True
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def history_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def last_version(self) -> int:
        return version_count(self.history_rows()) if self.exists() else 0

    def write_history(self, history: DataFrame) -> None:
        """Write prepared history rows (with the version columns) as the table's first versions."""
        history.sortWithinPartitions("_version").write.mode("append").parquet(self.path)

    def commit(self, rows: DataFrame, operation: str, note: str | None = None,
               deleted: DataFrame | None = None) -> int:
        """Append ``rows`` (and tombstones for the keys in ``deleted``) as one new version."""
        version = self.last_version() + 1
        stamp = F.current_timestamp()
        meta = {"_version": F.lit(version).cast("bigint"), "_committed_at": stamp,
                "_operation": F.lit(operation), "_note": F.lit(note).cast("string")}
        out = rows.withColumns({**meta, "_deleted": F.lit(False)})
        if deleted is not None:
            cols = [c for c in rows.columns]
            tomb = deleted.select(self.key).join(rows.select(self.key), self.key, "left_anti")
            tomb = tomb.select(*[F.col(c) if c == self.key else F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                 for c in cols])
            out = out.unionByName(tomb.withColumns({**meta, "_deleted": F.lit(True)}))
        out.write.mode("append").parquet(self.path)
        return version

    def snapshot(self, version: int | None = None) -> DataFrame:
        return latest_rows(self.history_rows(), self.key, version=version)

    def rollback(self, version: int) -> int:
        """Restore the contents of ``version`` by writing them as one more version."""
        old = read_version(self.history_rows(), self.key, version)
        current = self.snapshot()
        return self.commit(old, "rollback", note=f"restore version {version}", deleted=current)
