"""Named tables that outlive a run and change one partition at a time.

A table is a catalog entry partitioned by a date column.  A change writes the new
contents of the dates it touches to a new folder and then points only those partitions
there.  If the write fails, the table stays as it was; all other dates keep their files.
Every session that reads the table by name sees the change, and each change counts as a
new version of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.operators.tables import ROW_GROUP_BYTES, add_columns, update_where, write_partitioned
from adpulse.session import checkpointed, new_work_dir, setting

NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # folder name of rows without a date


def catalog_partitions(spark: SparkSession):
    """Lets the catalog keep the partitions' places, whatever the session's setting is."""
    return setting(spark, "spark.sql.hive.manageFilesourcePartitions", "true")


class DatedTable:
    """The table ``name`` (``database.table``) with ``schema``, partitioned by its date column ``by``."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType, by: str):
        self.spark, self.name, self.by = spark, name, by
        database = name.split(".")[0]
        if not spark.catalog.databaseExists(database) or not spark.catalog.tableExists(name):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            with catalog_partitions(spark):
                spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{by}`) "
                          f"LOCATION '{new_work_dir(spark, name.replace('.', '/'))}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def version(self) -> int:
        """How many changes the table has seen."""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").where("key = 'version'").first()
        return int(found.value) if found else 0

    def dates(self) -> set[str]:
        """The dates that the table holds, as text."""
        with catalog_partitions(self.spark):
            return {r.partition.split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}

    def replace(self, rows: DataFrame, whole: bool = False, clustered: bool = True) -> list[str]:
        """Makes ``rows`` the contents of the dates they have; returns these dates.

        With ``whole`` the rows are all of the table: dates without rows are dropped.  Rows
        that aren't ``clustered`` are written without a shuffle, into more and smaller files.
        """
        return self._put(rows, self.dates() if whole else set(), clustered=clustered)

    def upsert(self, rows: DataFrame, key: list[str]) -> list[str]:
        """Adds ``rows``, one per key, in place of the rows with the same key (NULLs are equal), whatever their date."""
        if not self.dates():
            return self._put(rows, set())
        rows = checkpointed(rows)  # read three times below
        new = rows.select(*[F.col(k).alias(f"_new_{k}") for k in key])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in key])
        touched = set(self._counts(rows)) | set(self._counts(self.read().join(new, same, "left_semi")))
        return self._put(self._on(touched).join(new, same, "left_anti").unionByName(rows, allowMissingColumns=True), touched)

    def delete(self, hit: Column) -> int:
        """Removes the rows for which ``hit`` is true, rewriting only their dates; returns how many there were."""
        found = self._counts(self.read().where(hit))
        if found:
            self._put(self._on(set(found)).where(~F.coalesce(hit, F.lit(False))), set(found))
        return sum(found.values())

    def update(self, hit: Column, values: dict[str, Column]) -> int:
        """Sets columns of the rows for which ``hit`` is true, rewriting only their dates; returns how many there are."""
        found = self._counts(self.read().where(hit))
        if found:
            self._put(update_where(self._on(set(found)), hit, values), set(found))
        return sum(found.values())

    def add_columns(self, types: dict[str, str]) -> None:
        """Adds those columns that the table lacks; stored files stay and read as NULL there."""
        missing = {c: t for c, t in types.items() if c not in self.read().columns}
        if missing:
            add_columns(self.spark, self.name, missing)

    def compact(self, file_bytes: int = ROW_GROUP_BYTES) -> list[str]:
        """Rewrites the dates whose rows lie in more files than files of ``file_bytes`` need; returns these dates."""
        files = self.read().select(self.by, "_metadata.file_path", "_metadata.file_size").distinct()
        small = files.groupBy(self.by).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")).where(
            F.col("files") > F.ceil(F.col("bytes") / file_bytes))
        dates = set(self._counts(small))
        if not dates:
            return []
        with setting(self.spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(file_bytes)):
            return self._put(self._on(dates), dates, file_bytes)

    def _counts(self, rows: DataFrame) -> dict[str, int]:
        """Rows per date, as text: one entry per date of the calendar at most."""
        counts = rows.groupBy(F.col(self.by).cast("string").alias("date")).count().collect()
        return {NO_DATE if r["date"] is None else r["date"]: r["count"] for r in counts}

    def _on(self, dates: set[str]) -> DataFrame:
        rows = self.read()
        kind = rows.schema[self.by].dataType
        named = F.col(self.by).isin([F.lit(d).cast(kind) for d in sorted(dates - {NO_DATE})])
        return rows.where(named | F.col(self.by).isNull() if NO_DATE in dates else named)

    def _put(self, rows: DataFrame, emptied: set[str], file_bytes: int | None = None, clustered: bool = True) -> list[str]:
        """Makes ``rows`` the contents of their dates and drops those of ``emptied`` that have no rows."""
        path = new_work_dir(self.spark, self.name.replace(".", "/"))
        stored = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in self.read().schema]
        write_partitioned(rows.select(*stored), path, [self.by], file_bytes=file_bytes, clustered=clustered)
        written = self._folders(path)
        held = self.dates()
        with catalog_partitions(self.spark):
            for date in sorted(written - held):
                self.spark.sql(f"ALTER TABLE {self.name} ADD PARTITION ({self._spec(date)}) LOCATION '{path}/{self.by}={date}'")
            for date in sorted(written & held):
                self.spark.sql(f"ALTER TABLE {self.name} PARTITION ({self._spec(date)}) SET LOCATION '{path}/{self.by}={date}'")
            for date in sorted(held & emptied - written):
                self.spark.sql(f"ALTER TABLE {self.name} DROP PARTITION ({self._spec(date)})")
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('version' = '{self.version() + 1}')")
        self.spark.sql(f"REFRESH TABLE {self.name}")
        return sorted(written)

    def _spec(self, date: str) -> str:
        return f"`{self.by}` = " + ("NULL" if date == NO_DATE else f"'{date}'")

    def _folders(self, path: str) -> set[str]:
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{self.by}=*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return {f.getPath().getName().split("=", 1)[1] for f in found or []}
