"""How many events a watermark costs: the event table replayed as a stream in arrival order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.session import checkpointed
from adpulse.streaming.sinks import KeyedUpdateSink, read_current, run_available


def watermark_drops(spark: SparkSession, events: DataFrame, root: str, delay: str = "5 seconds",
                    window: str = "5 minutes", batch: str = "1 hour", parts: int = 8) -> DataFrame:
    """Events replayed, and those missing from the windows, per UTC arrival day and in total (NULL day).

    The arrivals of each ``batch`` of time are one micro-batch of a query that counts
    events per window behind a watermark.  What the windows hold in the end is compared
    with what was replayed, so the figure is Spark's own behaviour.  The watermark moves
    between micro-batches only: an event that is late within its own one still counts,
    and a shorter ``batch`` finds more late events but takes longer.  Events without a
    time or an arrival time are left out.

    The arrivals are cut into ``parts`` spans of time whose queries run side by side.  Each
    begins with the latest event time before its span, so its watermark stands where that of
    a single query would.
    """
    dated = events.where(F.col("timestamp").isNotNull() & F.col("processed_at").isNotNull()).select(
        "timestamp", F.to_date("processed_at").alias("arrival_date"),
        F.window("processed_at", batch)["start"].cast("long").alias("arrival_batch"))
    # Events of one micro-batch and window are kept or dropped together, so their number and latest time stand for them.
    summed = dated.groupBy("arrival_batch", "arrival_date", F.window("timestamp", window).alias("window")).agg(
        F.max("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("events")).drop("window")
    summed = checkpointed(summed)
    # One row per micro-batch: its part, and the latest event time before it.
    batches = summed.groupBy("arrival_batch").agg(F.max("timestamp").alias("latest"), F.min("arrival_date").alias("arrival_date"))
    order = Window.orderBy("arrival_batch")
    numbered = batches.select("arrival_batch", "arrival_date", F.ntile(parts).over(order).alias("part"),
                              F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("timestamp"))
    first = numbered.groupBy("part").agg(F.min_by(F.struct("arrival_date", "timestamp"), "arrival_batch").alias("_first")).where(
        "_first.timestamp IS NOT NULL").select(F.lit(-1).cast("long").alias("arrival_batch"), "_first.*", F.lit(0).cast("long").alias("events"), "part")
    dealt = summed.join(F.broadcast(numbered.select("arrival_batch", "part")), "arrival_batch").unionByName(first)
    # A stream reads files by age: one task writes the few rows of a part, one file after the other in order of arrival.
    dealt.repartition(parts, "part").sortWithinPartitions("part", "arrival_batch").write.partitionBy("part", "arrival_batch").parquet(f"{root}/arrivals")
    stored = StructType([f for f in summed.schema if f.name != "arrival_batch"])
    arrivals = spark.read.schema(stored).parquet(f"{root}/arrivals")

    # A micro-batch has few windows however many events, so one state partition does; a session of its own keeps that setting.
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    # With a single aggregate, late events can be held against the newest watermark, not the one before it.
    session.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")

    def counted(part: int) -> DataFrame:
        return (session.readStream.schema(stored).option("maxFilesPerTrigger", 1).parquet(f"{root}/arrivals/part={part}")
                .withWatermark("timestamp", delay)
                .groupBy("arrival_date", F.window("timestamp", window).alias("window")).agg(F.sum("events").alias("kept")))

    def counts(part: int) -> str:
        return f"{root}/window_counts/{part}"

    used = sorted(r.part for r in numbered.select("part").distinct().collect())
    queries = [counted(k).writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint/{k}").trigger(
        availableNow=True).foreachBatch(KeyedUpdateSink(counts(k))).start() for k in used]
    try:
        for query in queries:
            run_available(query)
    finally:
        for query in queries:
            query.stop()

    result = StructType.fromDDL("arrival_date DATE, window STRUCT<start: TIMESTAMP, end: TIMESTAMP>, kept BIGINT")
    parts_kept = [read_current(spark, counts(k), ["arrival_date", "window"], result).select("arrival_date", "kept") for k in used]
    kept = reduce(DataFrame.unionByName, parts_kept, spark.createDataFrame([], "arrival_date DATE, kept BIGINT")).groupBy(
        "arrival_date").agg(F.sum("kept").alias("kept"))
    daily = arrivals.groupBy("arrival_date").agg(F.sum("events").alias("events")).join(kept, "arrival_date", "left")
    missing = F.col("events") - F.col("kept")
    return daily.withColumn("kept", F.coalesce("kept", F.lit(0))).rollup("arrival_date").agg(
        F.sum("events").alias("events"), F.sum("kept").alias("kept")).select(
        "arrival_date", "events", missing.alias("dropped_events"), (missing / F.col("events") * 100.0).alias("dropped_percent"))
