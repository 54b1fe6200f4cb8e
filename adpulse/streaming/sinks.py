"""Exactly-once sinks for update-mode streaming aggregates."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


COMPACT_EVERY = 50  # micro-batches


class KeyedUpdateSink:
    """``foreachBatch`` target: micro-batch ``n`` is written to ``<path>/_batch=n``.

    A replayed batch overwrites its own folder, so the sink is idempotent; the
    current result is the row of the highest batch for each key, or what a report makes of
    all rows.  With ``merge``, a function that reduces stored rows to fewer that mean the
    same, every ``compact_every`` batches the rows so far are stored once more in reduced
    form.  Readers then take those and only the batches after them.
    """

    def __init__(self, path: str, finish=None, merge=None, compact_every: int = COMPACT_EVERY):
        self.path, self.finish, self.merge, self.compact_every = path, finish, merge, compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.finish(batch) if self.finish else batch
        out.write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")
        if self.merge and (batch_id + 1) % self.compact_every == 0:
            stored = read_batches(batch.sparkSession, self.path, out.schema, before=batch_id)
            self.merge(stored).write.mode("overwrite").parquet(f"{_compacted(self.path)}/upto={batch_id}")


class MessageSink(KeyedUpdateSink):
    """``foreachBatch`` target for keyed messages: each batch is stored, then sent to the broker at ``servers``, if any.

    The stored messages are the file stand-in of the topic and hold each message once, also
    after a restart.  To the broker a batch that was cut short is sent again from what was
    stored, so no message is lost; consumers tell repeats by the header ``batch`` and the key.
    """

    def __init__(self, path: str, encode, servers: str | None = None, topic: str | None = None):
        super().__init__(path, encode)
        self.servers, self.topic = servers, topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        if self.servers:
            stored = batch.sparkSession.read.parquet(f"{self.path}/_batch={batch_id}")
            header = F.array(F.struct(F.lit("batch").alias("key"), F.lit(str(batch_id)).cast("binary").alias("value")))
            (stored.select("key", "value", header.alias("headers")).write.format("kafka")
             .option("kafka.bootstrap.servers", self.servers).option("includeHeaders", "true").option("topic", self.topic).save())


def newest_per_key(keys: list[str]):
    """The ``merge`` of rows that replace earlier ones of the same key."""
    def merge(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.col("_batch")).alias("_row"))
        return newest.select("_row.*")

    return merge


def summed(merge_totals):
    """The ``merge`` of totals that add up by ``merge_totals``; the result counts as rows of the newest batch."""
    def merge(rows: DataFrame) -> DataFrame:
        return merge_totals(rows.drop("_batch")).select("*", F.lit(None).cast("long").alias("_batch"))

    return merge


def _compacted(path: str) -> str:
    return f"{path}_compacted"


def compacted_until(spark: SparkSession, path: str, before: int | None = None) -> int:
    """The last batch that a finished compaction covers (below ``before``); -1 without one."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{_compacted(path)}/upto=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    covered = [int(f.getPath().getParent().getName().split("=")[1]) for f in found or []]
    return max((n for n in covered if before is None or n < before), default=-1)


def read_batches(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows stored under ``path``, with their ``_batch``: compacted ones and later micro-batches; none before the first.

    ``before`` leaves out a compaction of that batch or later, so that a replay builds the same one.
    """
    schema = StructType(schema.fields + [StructField("_batch", LongType())])
    covered = compacted_until(spark, path, before)
    try:
        rows = spark.read.schema(schema).parquet(path).where(F.col("_batch") > covered)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if covered < 0:
        return rows
    return rows.unionByName(spark.read.schema(schema).parquet(f"{_compacted(path)}/upto={covered}"))


def read_current(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """Newest row per key across all written micro-batches (empty, with ``schema``, before the first)."""
    return newest_per_key(keys)(read_batches(spark, path, schema)).select(*schema.fieldNames())


def run_available(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input (or for the timeout), then stop it cleanly."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False or query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
