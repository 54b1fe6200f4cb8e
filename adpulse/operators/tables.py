"""Lake-table upkeep as Spark jobs.

A table is a catalog entry over a Parquet folder.  Jobs that change rows write
a complete new folder and then repoint the catalog entry in one metadata step
(``ALTER TABLE ... SET LOCATION``), so readers see either the old or the new
contents, never a half-written table, and the old folder stays readable until
the switch.  Schema growth uses ``ALTER TABLE ... ADD COLUMNS``: old files read
the new columns as NULL without being rewritten.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.session import setting
from adpulse.sources.schemas import (
    CAMPAIGN_EVENTS,
    CAMPAIGN_SUMMARIES,
    ENRICHED_EVENTS,
    USER_PROFILES,
    WINDOW_METRICS,
)

# Declared partition layouts of the lake tables.
EVENT_PARTITIONS = ["campaign_id", "platform", "event_type"]
EVENT_DAY_PARTITIONS = ["event_date", "campaign_id", "platform", "event_type"]
EVENT_TABLE_PARTITIONS = ["event_date"]
PROFILE_PARTITIONS = ["country", "platform"]
WINDOW_METRIC_PARTITIONS = ["campaign_id"]
SUMMARY_PARTITIONS = ["date", "platform"]

ROW_GROUP_BYTES = 128 * 1024 * 1024
PAGE_BYTES = 1024 * 1024


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    partitions: list[str]


LAKE_TABLES = [
    TableSpec("campaign_events", CAMPAIGN_EVENTS, EVENT_PARTITIONS),
    TableSpec("user_profiles", USER_PROFILES, PROFILE_PARTITIONS),
    TableSpec("enriched_events", ENRICHED_EVENTS, EVENT_PARTITIONS),
    TableSpec("window_metrics", WINDOW_METRICS, WINDOW_METRIC_PARTITIONS),
    TableSpec("campaign_summaries", CAMPAIGN_SUMMARIES, SUMMARY_PARTITIONS),
]


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, database: str, spec: TableSpec, location: str) -> str:
    """CREATE TABLE IF NOT EXISTS over ``location`` with the declared partitioning."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    parts = f" PARTITIONED BY ({', '.join(spec.partitions)})" if spec.partitions else ""
    with setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.name}` ({_ddl(spec.schema)}) USING parquet"
            f"{parts} LOCATION '{location}'"
        )
    return f"`{database}`.`{spec.name}`"


def create_tables(spark: SparkSession, database: str, root: str, specs=LAKE_TABLES) -> DataFrame:
    """Create the five lake tables if absent; returns name, location and partition columns."""
    rows = []
    for spec in specs:
        location = f"{root}/{spec.name}"
        create_table(spark, database, spec, location)
        rows.append((spec.name, location, spec.partitions))
    return spark.createDataFrame(rows, "table_name STRING, location STRING, partition_columns ARRAY<STRING>")


def write_partitioned(df: DataFrame, path: str, partitions: list[str], mode: str = "append",
                      file_bytes: int | None = None, clustered: bool = True, together: int | None = None, **options: str) -> None:
    """Write ``df`` under ``path`` partitioned by ``partitions``.

    Rows are first clustered by the partition columns (``rebalance``), so each
    folder is written by one task and gets one file, while adaptive execution
    still splits a hot folder's rows over several tasks.  A small minimum
    partition size keeps all cores writing when the data is small but the
    folders are many.  Without ``clustered`` each task writes its rows as they come, a file
    for each folder they belong to.  With ``together`` only that many of the first partition columns
    cluster the rows: the folders below are made by one task and moved into place as one.
    ``options`` go to the writer.
    """
    spark = df.sparkSession
    writer_df = df.hint("rebalance", *partitions[:together]) if partitions and clustered else df
    writer = writer_df.write.mode(mode).options(**options)
    if file_bytes:
        writer = writer.option("parquet.block.size", file_bytes).option("parquet.page.size", PAGE_BYTES)
    if partitions:
        writer = writer.partitionBy(*partitions)
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    prior = spark.conf.get(key)
    if partitions and not file_bytes:
        spark.conf.set(key, "64KB")
    try:
        writer.parquet(path)
    finally:
        spark.conf.set(key, prior)


def listed_per_core(spark: SparkSession) -> AbstractContextManager[None]:
    """Inside the block, the folders of a table are listed by one task per core.

    Spark would start a task for each subfolder, and these jobs take most of the time of
    opening a table with thousands of folders.
    """
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))


def register_table(spark: SparkSession, table: str, path: str, schema: StructType, partitions: list[str]) -> None:
    """Point catalog table ``table`` at ``path``, creating it if absent.

    Partitions are discovered from the folder at read time rather than tracked
    in the catalog, so repointing the table switches every partition at once.
    """
    database, name = table.split(".", 1)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(f"{database}.{name}"):
        switch_location(spark, table, path)
        return
    parts = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    with setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
        spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet{parts} LOCATION '{path}'")


def switch_location(spark: SparkSession, table: str, path: str) -> None:
    """Repoint ``table`` to a fully written folder in one catalog update."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {table}")


def processed_before(as_of: Column, days: int = 30, column: str = "processed_at") -> Column:
    """Whether ``column`` is earlier than as_of - days; NULL if it is NULL."""
    return F.col(column) < as_of - F.expr(f"INTERVAL {int(days)} DAYS")


def retention_keep(events: DataFrame, as_of: Column, days: int = 30, column: str = "processed_at") -> DataFrame:
    """Rows to keep: ``column`` NULL or not earlier than as_of - days (a row at the cutoff stays)."""
    return events.where(~F.coalesce(processed_before(as_of, days, column), F.lit(False)))


def recent_event_detail(events: DataFrame, as_of: Column, hours: int = 24) -> DataFrame:
    """Detail rows with timestamp strictly after as_of - hours, plus rows without a time."""
    cutoff = as_of - F.expr(f"INTERVAL {int(hours)} HOURS")
    return events.where(F.col("timestamp").isNull() | (F.col("timestamp") > cutoff))


def update_where(df: DataFrame, predicate: Column, values: dict[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE as one projection: ``when(pred, new).otherwise(old)`` per column."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()})


def add_columns(spark: SparkSession, table: str, columns: dict[str, str]) -> None:
    """ALTER TABLE ADD COLUMNS: existing files read the new nullable columns as NULL."""
    cols = ", ".join(f"`{c}` {t}" for c, t in columns.items())
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("timestamp"))


def newest_per_event(events: DataFrame, key: str = "event_id", order: str = "processed_at",
                     count_as: str | None = None) -> DataFrame:
    """One row per key: the copy with the greatest ``order`` (ties: the greatest values), optionally with a copy count."""
    # One struct is both compared and kept, so that rows are shuffled with each value once.
    kept = [order, *[c for c in events.columns if c not in (key, order)]]
    out = events.groupBy(key).agg(F.max(F.struct(*kept)).alias("_row"), *([F.count(F.lit(1)).alias(count_as)] if count_as else []))
    return out.select(*[F.col(c if c == key else f"_row.{c}").alias(c) for c in events.columns], *([count_as] if count_as else []))


def widen_columns(df: DataFrame, widen: dict[str, str], drop: list[str] = ()) -> DataFrame:
    """Cast the named columns to wider types and drop others (a rewrite, not an in-place change)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in widen.items()}).drop(*drop)
