"""Streaming jobs over the event topic, the dead-letter topic and stored tables.

Each ``*_job`` function starts its queries with ``trigger(availableNow=True)``
-- drain what is there, then stop -- which is also how a scheduled run catches
up after downtime; pass ``trigger={"processingTime": "60 seconds"}`` for a
continuously running job.  Sources are files here; a Kafka source with the
same envelope columns plugs in unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.functions.rates import rate_percents, revenue_sum, unit_revenue
from adpulse.functions.scores import engagement_metrics
from adpulse.operators import dead_letters as dl
from adpulse.operators.metrics import or_unknown, type_counts
from adpulse.functions.text import json_text_is_object, json_value, parse_iso_timestamp, parse_number
from adpulse.operators.parsing import EVENT_FIELD_ORDER, lenient_parse, validate_event_frame
from adpulse.operators.tables import EVENT_PARTITIONS, EVENT_TABLE_PARTITIONS, listed_per_core, write_partitioned
from adpulse.operators.windows import merge_totals, window_report, window_totals
from adpulse.sources.schemas import CAMPAIGN_EVENTS, EVENT_TYPES, columns
from adpulse.streaming.sinks import KeyedUpdateSink, newest_per_key, read_batches, read_current, run_available, summed

AVAILABLE_NOW = {"availableNow": True}
EVENT_WATERMARK = "5 seconds"


@dataclass
class StreamRun:
    """Folders of one streaming run: outputs and one checkpoint per sink."""
    root: str

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _start(df: DataFrame, run: StreamRun, name: str, trigger: dict, mode: str = "append", fmt: str = "parquet",
           partitions: list[str] | None = None, sink=None):
    w = df.writeStream.queryName(f"{name}_{abs(hash(run.root)) % 10**8}").option("checkpointLocation", run.checkpoint(name)).trigger(**trigger)
    if sink is not None:
        return w.outputMode(mode).foreachBatch(sink).start()
    w = w.outputMode(mode).format(fmt)
    if partitions:
        w = w.partitionBy(*partitions)
    return w.start(run.out(name))


# --- main campaign job -------------------------------------------------------------------

def lenient_event_stream(messages: DataFrame) -> DataFrame:
    """Envelope columns plus the lenient parse (error, fields)."""
    parsed = lenient_parse(messages.select("topic", "partition", "offset", "key", "value", "timestamp"))
    return parsed.drop("event")


def typed_lenient_events(parsed: DataFrame) -> DataFrame:
    """Event-table columns from parsed text maps; time from ISO text (no zone is UTC)."""
    f = F.col("fields")

    def get(k):
        return F.try_element_at(f, F.lit(k))

    return parsed.where(F.col("error").isNull()).select(
        get("event_id").alias("event_id"), get("user_id").alias("user_id"), get("campaign_id").alias("campaign_id"),
        get("event_type").alias("event_type"), get("platform").alias("platform"),
        parse_iso_timestamp(get("timestamp")).alias("timestamp"), parse_number(get("revenue")).alias("revenue"),
        get("currency").alias("currency"), get("country").alias("country"), get("device_type").alias("device_type"),
        get("app_version").alias("app_version"), get("creative_id").alias("creative_id"),
        get("placement_id").alias("placement_id"), get("metadata").alias("metadata"),
        F.current_timestamp().alias("processed_at"),
    )


WINDOW_METRIC_SCHEMA = columns(
    "campaign_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, first_event_at TIMESTAMP, "
    "last_event_at TIMESTAMP, impressions BIGINT, clicks BIGINT, conversions BIGINT, installs BIGINT, "
    "purchases BIGINT, revenue DOUBLE, ctr_percent DOUBLE, cvr_percent DOUBLE, cpm DOUBLE, processed_at TIMESTAMP")


def window_metrics_table(totals: DataFrame) -> DataFrame:
    """The window_metrics table from the totals stored per micro-batch; ``processed_at`` is that of the last one."""
    written = totals.groupBy("campaign_id", "window").agg(F.max("processed_at").alias("processed_at")).select(
        "campaign_id", F.col("window.start").alias("window_start"), "processed_at")
    return window_report(totals).join(written, ["campaign_id", "window_start"]).select(*WINDOW_METRIC_SCHEMA.fieldNames())


class ParsedFanOut:
    """``foreachBatch`` target writing one parsed micro-batch to the event table, the dead-letter sink and the window totals.

    The batch is parsed once and cached; all outputs of batch ``n`` go to
    ``_batch=n`` folders, so a replayed batch overwrites its own output.
    """

    def __init__(self, run: StreamRun, event_partitions: list[str]):
        self.run, self.event_partitions = run, event_partitions
        self.totals = KeyedUpdateSink(run.out("window_metrics"), stamped_window_totals, summed(merge_totals))

    def __call__(self, parsed: DataFrame, batch_id: int) -> None:
        parsed = parsed.persist()
        try:
            events = typed_lenient_events(parsed)
            (events.withColumn("event_date", F.to_date("timestamp")).write.mode("overwrite").partitionBy(*self.event_partitions)
             .parquet(f"{self.run.out('campaign_events')}/_batch={batch_id}"))
            failures = parsed.where(F.col("error").isNotNull()).select(
                F.struct("topic", "partition", "offset", "key", "value", "timestamp").alias("original_event"),
                F.col("error").alias("error_message"), F.current_timestamp().alias("failed_at"),
                F.lit(0).alias("retry_count"), F.current_timestamp().alias("dlq_timestamp"))
            failures.write.mode("overwrite").json(f"{self.run.out('dead_letters')}/_batch={batch_id}")
            self.totals(events, batch_id)
        finally:
            parsed.unpersist()


def stamped_window_totals(events: DataFrame) -> DataFrame:
    return window_totals(events).withColumn("processed_at", F.current_timestamp())


def campaign_stream_job(spark: SparkSession, messages: DataFrame, root: str, trigger: dict = AVAILABLE_NOW,
                        topic: str = "campaign_events", event_partitions=EVENT_TABLE_PARTITIONS) -> DataFrame:
    """Event topic -> lenient parse -> event table, window_metrics table and dead-letter sink.

    One query parses each micro-batch once and writes all three.  Of the 5-minute
    windows it stores what each micro-batch adds, so events count however late they
    come and no window is held in memory; the watermark only tells how far event time has
    come.  The event table is partitioned by UTC day: per-campaign/platform/type folders
    would add one small file per folder and micro-batch.  Returns the window_metrics
    table as it stands after the run.
    """
    run = StreamRun(root)
    parsed = lenient_event_stream(messages.where(F.col("topic") == topic))
    timed = parsed.withColumn("event_time", parse_iso_timestamp(F.try_element_at("fields", F.lit("timestamp"))))
    run_available(_start(timed.withWatermark("event_time", EVENT_WATERMARK), run, "events_dead_letters_and_windows", trigger,
                         sink=ParsedFanOut(run, event_partitions)))
    stored = stamped_window_totals(typed_lenient_events(parsed)).schema
    return window_metrics_table(read_batches(spark, run.out("window_metrics"), stored))


# --- strict ingest ---------------------------------------------------------------------------

INGESTED_EVENTS = StructType(columns("topic STRING, partition INT, offset BIGINT").fields + CAMPAIGN_EVENTS.fields)


class ValidatedFanOut:
    """``foreachBatch`` target writing one validated micro-batch to the event table and the reject table.

    The batch is validated once.  Rows are clustered by partition folder, so a folder gets few
    files, while a folder too large for one task is split.  A replayed batch overwrites its own output.
    """

    def __init__(self, run: StreamRun):
        self.run = run

    def __call__(self, checked: DataFrame, batch_id: int) -> None:
        checked = checked.persist()
        try:
            valid = checked.where(F.size("failed") == 0).drop("failed", "value").withColumn("processed_at", F.current_timestamp())
            # Thousands of folders: tasks move their own files, which is safe because a replay overwrites the batch.
            write_partitioned(valid, f"{self.run.out('campaign_events')}/_batch={batch_id}", EVENT_PARTITIONS, mode="overwrite",
                              **{"mapreduce.fileoutputcommitter.algorithm.version": "2"})
            rejected = checked.where(F.size("failed") > 0).select("topic", "partition", "offset", "value", "failed")
            rejected.write.mode("overwrite").parquet(f"{self.run.out('rejected_events')}/_batch={batch_id}")
        finally:
            checked.unpersist()


INGESTED_COLUMNS = ["topic", "partition", "offset", *EVENT_FIELD_ORDER, "processed_at"]


def event_ingest_job(spark: SparkSession, messages: DataFrame, root: str, trigger: dict = AVAILABLE_NOW,
                     topic: str = "campaign_events") -> DataFrame:
    """Strictly validated events appended to the partitioned event table; rejects quarantined with reasons.

    Returns the event table after the run.
    """
    run = StreamRun(root)
    staged = messages.where(F.col("topic") == topic).select(
        "topic", "partition", "offset", "value", json_value(F.col("value")).alias("_v"))
    staged = staged.withColumn("_obj", json_text_is_object(F.col("value"), F.col("_v")))
    checked = validate_event_frame(staged, "_v", "_obj").select(
        "topic", "partition", "offset", "value", *EVENT_FIELD_ORDER, "failed")
    run_available(_start(checked, run, "campaign_and_rejected_events", trigger, sink=ValidatedFanOut(run)))
    with listed_per_core(spark):
        return read_batches(spark, run.out("campaign_events"), INGESTED_EVENTS).select(*INGESTED_COLUMNS)


# --- lifetime state ------------------------------------------------------------------------

CAMPAIGN_STATE_SCHEMA = columns(
    "campaign_id STRING, impressions BIGINT, clicks BIGINT, conversions BIGINT, installs BIGINT, purchases BIGINT, "
    "revenue DOUBLE, start_time TIMESTAMP, end_time TIMESTAMP, ctr_percent DOUBLE, cvr_percent DOUBLE, cpm DOUBLE, "
    "cpa DOUBLE, cpi DOUBLE")


def campaign_state(events: DataFrame) -> DataFrame:
    """Lifetime campaign metrics as a streaming (or batch) aggregate."""
    agg = events.groupBy(or_unknown("campaign_id")).agg(
        *type_counts(EVENT_TYPES), F.coalesce(revenue_sum(), F.lit(0.0)).alias("revenue"),
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"))
    return agg.withColumns({**rate_percents(), **unit_revenue()}).select(*[f.name for f in CAMPAIGN_STATE_SCHEMA.fields])


def campaign_state_stream_job(spark: SparkSession, events: DataFrame, root: str,
                              trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Lifetime campaign metrics kept current per micro-batch; a new ``root`` starts from empty state."""
    run = StreamRun(root)
    q = _start(campaign_state(events), run, "campaign_state", trigger, mode="update",
               sink=KeyedUpdateSink(run.out("campaign_state"), merge=newest_per_key(["campaign_id"])))
    run_available(q)
    return read_current(spark, run.out("campaign_state"), ["campaign_id"], CAMPAIGN_STATE_SCHEMA)


USER_STATE_SCHEMA = columns(
    "user_id STRING, behavior_count BIGINT, duration_count BIGINT, avg_session_duration DOUBLE, "
    "start_time TIMESTAMP, end_time TIMESTAMP, total_events BIGINT, total_revenue DOUBLE, engagement_score DOUBLE")


def user_state(behaviors: DataFrame) -> DataFrame:
    """Lifetime behaviour metrics per user as a streaming aggregate (no event input, so totals are 0)."""
    agg = behaviors.groupBy(or_unknown("user_id")).agg(
        F.count(F.lit(1)).alias("behavior_count"),
        F.count_if(F.col("duration") > 0).alias("duration_count"),
        F.avg(F.when(F.col("duration") > 0, F.col("duration"))).alias("avg_session_duration_raw"),
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"))
    agg = agg.withColumns({"total_events": F.lit(0).cast("bigint"), "total_revenue": F.lit(0.0)})
    return agg.withColumns(engagement_metrics()).select(*[f.name for f in USER_STATE_SCHEMA.fields])


def user_state_stream_job(spark: SparkSession, behaviors: DataFrame, root: str,
                          trigger: dict = AVAILABLE_NOW) -> DataFrame:
    run = StreamRun(root)
    q = _start(user_state(behaviors), run, "user_state", trigger, mode="update",
               sink=KeyedUpdateSink(run.out("user_state"), merge=newest_per_key(["user_id"])))
    run_available(q)
    return read_current(spark, run.out("user_state"), ["user_id"], USER_STATE_SCHEMA)


# --- dead-letter monitor -------------------------------------------------------------------

CATEGORY_SCHEMA = columns("category STRING, message_count BIGINT")


def dead_letter_monitor(spark: SparkSession, dead_letters: DataFrame, root: str, duration_seconds: float = 300,
                        trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Follow the dead-letter stream for up to ``duration_seconds`` keeping counts per error category."""
    run = StreamRun(root)
    counts = dl.category_counts(dl.decode_dead_letters(dead_letters))
    q = _start(counts, run, "dead_letter_categories", trigger, mode="update",
               sink=KeyedUpdateSink(run.out("dead_letter_categories"), merge=newest_per_key(["category"])))
    run_available(q, duration_seconds)
    return read_current(spark, run.out("dead_letter_categories"), ["category"], CATEGORY_SCHEMA)


# --- reports over stored totals --------------------------------------------------------------

def totals_stream_job(spark: SparkSession, events: DataFrame, root: str, totals, report, name: str,
                      trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Store ``totals(micro-batch)`` of an event stream and return ``report`` over all that is stored.

    For reports that must count every late row or distinct users exactly: nothing is
    kept in streaming state, so no watermark is needed and no group's users are gathered
    in one state row.
    """
    run = StreamRun(root)
    run_available(_start(events, run, name, trigger, sink=KeyedUpdateSink(run.out(name), totals, summed(merge_totals))))
    return report(read_batches(spark, run.out(name), totals(events).schema))


# --- typed view over the topic -------------------------------------------------------------

VIEW_NAME = "campaign_events_stream"


def event_view_columns(parsed: str = "_v") -> dict:
    """The 14 typed columns read by name from the parsed message JSON (VARIANT column ``parsed``).

    No unwrapping; missing, null or wrongly typed fields read NULL; revenue
    accepts numbers only.
    """
    from adpulse.functions.text import json_get, json_kind

    v = F.col(parsed)

    def text(k):
        f = json_get(v, k)
        return F.when(json_kind(f) == "STRING", F.variant_get(f, "$", "string"))

    cols = {k: text(k) for k in ("event_id", "user_id", "campaign_id", "event_type", "platform")}
    cols["timestamp"] = parse_iso_timestamp(text("timestamp"))
    rev = json_get(v, "revenue")
    cols["revenue"] = F.when(json_kind(rev) == "NUMBER", F.variant_get(rev, "$", "double"))
    for k in ("currency", "country", "device_type", "app_version", "creative_id", "placement_id"):
        cols[k] = text(k)
    meta = json_get(v, "metadata")
    cols["metadata"] = F.when(json_kind(meta) == "OBJECT", F.to_json(meta))
    return cols


def event_stream_view(messages: DataFrame, topic: str = "campaign_events", name: str = VIEW_NAME) -> DataFrame:
    """Register the typed, 5-second-watermarked view of the event topic and return it."""
    staged = messages.where(F.col("topic") == topic).select(json_value(F.col("value")).alias("_v"))
    typed = staged.select(*[c.alias(k) for k, c in event_view_columns("_v").items()])
    view = typed.withWatermark("timestamp", EVENT_WATERMARK)
    view.createOrReplaceTempView(name)
    return view


def event_stream_view_job(spark: SparkSession, messages: DataFrame, root: str, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Run the SQL view to a file sink and read the result back as one batch."""
    run = StreamRun(root)
    event_stream_view(messages)
    rows = spark.sql(f"SELECT event_id, user_id, campaign_id, event_type, platform, timestamp, revenue, currency "
                     f"FROM {VIEW_NAME}")
    run_available(_start(rows, run, "event_view", trigger))
    return spark.read.parquet(run.out("event_view"))


# --- stream-static join and previews -------------------------------------------------------------

def profiled_event_stream(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stream-static inner join: each streamed event with the current profile of its user.

    The profile side is a batch DataFrame reduced to one row per user; Spark
    re-reads it every micro-batch, so profile updates are picked up.
    """
    from adpulse.operators.enrich import profiled_events

    return profiled_events(events, profiles).select(
        "event_id", "user_id", "campaign_id", "event_type", "timestamp", "user_age", "user_country",
        "user_platform", "user_premium")


def profiled_event_stream_job(spark: SparkSession, events: DataFrame, profiles: DataFrame, root: str,
                              trigger: dict = AVAILABLE_NOW) -> DataFrame:
    run = StreamRun(root)
    run_available(_start(profiled_event_stream(events, profiles), run, "profiled_events", trigger))
    return spark.read.parquet(run.out("profiled_events"))


def preview_stream(spark: SparkSession, result: DataFrame, label: str, mode: str = "update",
                   trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Run a result stream into an in-memory table named ``label`` and return that table.

    The memory sink keeps its rows on the driver, so use it to look at a
    stream during development, not for large outputs.
    """
    q = result.writeStream.queryName(label).outputMode(mode).format("memory").trigger(**trigger).start()
    run_available(q)
    return spark.table(label)


# --- window reports over the event stream -----------------------------------------------------

def window_report_stream_job(spark: SparkSession, events: DataFrame, root: str, report, keys: list[str],
                             name: str, watermark: str = EVENT_WATERMARK, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Run a window report (a function of the event stream) in update mode and return its current rows.

    The watermark bounds the window state; windows behind it are final and
    evicted, and rows arriving later than the watermark are dropped.
    """
    run = StreamRun(root)
    result = report(events.withWatermark("timestamp", watermark))
    q = _start(result, run, name, trigger, mode="update", sink=KeyedUpdateSink(run.out(name)))
    run_available(q)
    return read_current(spark, run.out(name), keys, result.schema)
