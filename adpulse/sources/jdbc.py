"""Serving-database access through Spark's JDBC data source.

Reads and full refreshes go straight through ``spark.read.jdbc`` and
``DataFrame.write.jdbc``.  An upsert writes the fresh rows to a staging table
in one distributed write and lets the database apply them with a single
``MERGE`` (run by the database's own client after the write), so the serving
table changes in one transaction.  These helpers need the database's JDBC
driver on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.sync import SYNC_KEYS, SYNC_MEASURES


def read_serving(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                 partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                 partitions: int = 8) -> DataFrame:
    """Read the serving table; with a numeric ``partition_column`` the read is split into range queries."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def replace_serving(rows: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Full refresh: overwrite the table's rows (truncate keeps its indexes and grants)."""
    (rows.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))


def stage_for_merge(rows: DataFrame, url: str, staging: str, properties: dict[str, str],
                    batch_size: int = 10_000) -> None:
    """Write the fresh rows to the staging table that the ``MERGE`` reads."""
    (rows.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size)
     .jdbc(url, staging, properties=properties))


def merge_statement(target: str, staging: str, keys=SYNC_KEYS, measures=SYNC_MEASURES) -> str:
    """The standard-SQL ``MERGE`` applying staged rows: matched keys take new measures and update time."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join([f"{m} = s.{m}" for m in measures] + ["updated_at = s.updated_at"])
    cols = [*keys, *measures, "created_at", "updated_at"]
    values = ", ".join(f"s.{c}" for c in cols)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({values})")
