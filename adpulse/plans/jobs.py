"""Jobs that write tables, sinks or streams, each in a fresh folder under the shared root.

Every job returns what it wrote, read back through Spark, so a caller sees
exactly what downstream readers see.
"""

from __future__ import annotations

import time
import zlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from adpulse.functions.rates import revenue_sum
from adpulse.operators import asof, click_bursts, dead_letters, enrich, incremental, lake, metrics, reports, silences, sync, tables, versioning, windows
from adpulse.operators.parsing import validate_behaviors, validate_profiles
from adpulse.plans.messages import middle_version, profile_history
from adpulse.plans.params import CALENDAR, day, ts
from adpulse.session import checkpointed, new_work_dir
from adpulse.sources import messages, sinks
from adpulse.sources.schemas import CAMPAIGN_EVENTS, CAMPAIGN_SUMMARIES, ENRICHED_EVENTS, EVENT_ATTRIBUTION_COLUMNS, SERVING_DAILY_METRICS, columns
from adpulse.sources.tables import read_table, stream_table
from adpulse.streaming import enriched
from adpulse.streaming import jobs as streams
from adpulse.streaming.replay import watermark_drops as replay_drops

DATABASE = "adpulse"
EVENTS_WITH_DATE = StructType(CAMPAIGN_EVENTS.fields + [StructField("event_date", DateType())])


def _run_tag(root: str) -> str:
    return root.rsplit("/", 1)[-1].replace("-", "_")


def _events(spark, data_dir):
    return read_table(spark, data_dir, "campaign_events")


def lasting_name(data_dir: str, table: str) -> str:
    """The name under which ``table`` is kept for this data folder, the same in every run."""
    return f"{DATABASE}.{table}_{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def event_table(spark: SparkSession, data_dir: str, name: str, clustered: bool = True) -> lake.DatedTable:
    """The lasting event table ``name``; a new one is loaded with the stored events, ``clustered`` into few files or not."""
    table = lake.DatedTable(spark, name, EVENTS_WITH_DATE, "event_date")
    if not table.version():
        table.replace(tables.with_event_date(_events(spark, data_dir)), clustered=clustered)
    return table


# --- table creation and loads --------------------------------------------------------------

def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the partitioned lake tables (if absent) in a database of this run and load two of them.

    Profiles and daily campaign summaries are appended through the catalog
    (``insertInto`` writes the declared partitions); the result lists every
    table with its location, partition columns and row count.
    """
    root = new_work_dir(spark, "lake")
    database = f"{DATABASE}_{_run_tag(root)}"
    created = tables.create_tables(spark, database, root)
    profiles = read_table(spark, data_dir, "user_profiles")
    summaries = metrics.daily_summary(_events(spark, data_dir), profiles)
    for name, rows in (("user_profiles", profiles), ("campaign_summaries", summaries)):
        target = spark.table(f"`{database}`.`{name}`")
        rows.select(*target.columns).write.insertInto(f"`{database}`.`{name}`")
    counts = [(spec.name, spark.table(f"`{database}`.`{spec.name}`").count()) for spec in tables.LAKE_TABLES]
    sizes = spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")
    return created.join(sizes, "table_name")


def load_event_table(spark: SparkSession, data_dir: str, root: str, partitions=tables.EVENT_TABLE_PARTITIONS) -> str:
    """Append the stored events to a lake table folder partitioned by UTC day; returns the catalog name.

    One folder per day keeps files large; the finer campaign/platform/type
    layout multiplies small files and is used only where a table requires it.
    """
    path = f"{root}/campaign_events/v1"
    tables.write_partitioned(tables.with_event_date(_events(spark, data_dir)), path, partitions)
    name = f"{DATABASE}_{_run_tag(root)}.campaign_events"
    tables.register_table(spark, name, path, EVENTS_WITH_DATE, partitions)
    return name


# --- serving metrics -----------------------------------------------------------------------

def daily_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll events up to the serving grain and write the daily_metrics table."""
    root = new_work_dir(spark, "daily_metrics")
    metrics.daily_metrics(_events(spark, data_dir)).write.parquet(f"{root}/daily_metrics")
    return spark.read.parquet(f"{root}/daily_metrics")


def _publish_serving(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Write the new serving contents in one step to a new folder, then switch the table to it.

    The run log counts the rows this run inserted or updated, which carry its one
    ``updated_at``; a failed run is logged with that status before its error is raised.
    """
    started = time.time()
    obs = Observation("serving_sync")
    path = f"{root}/serving/{int(started * 1000)}"
    table = f"{DATABASE}_{_run_tag(root)}.serving_daily_metrics"
    synced, status = 0, "failed"
    try:
        rows.observe(obs, F.count_if(F.col("updated_at") == F.current_timestamp()).alias("rows")).write.parquet(path)
        tables.register_table(spark, table, path, SERVING_DAILY_METRICS, [])
        synced, status = int(obs.get["rows"]), "success"
    finally:
        log = spark.createDataFrame(
            [(time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime(started)), synced, float(time.time() - started), status)],
            "last_sync_time STRING, records_synced BIGINT, sync_duration DOUBLE, sync_status STRING",
        ).withColumn("last_sync_time", F.to_timestamp("last_sync_time"))
        log.write.mode("append").json(f"{root}/sync_log")
    return spark.table(table)


def _sync_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("last_sync_time TIMESTAMP, records_synced BIGINT, sync_duration DOUBLE, "
                             "sync_status STRING").json(f"{root}/sync_log")


def serving_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert freshly computed daily metrics into the serving table."""
    root = new_work_dir(spark, "serving_sync")
    source = metrics.daily_metrics(_events(spark, data_dir))
    target = read_table(spark, data_dir, "serving_daily_metrics")
    return _publish_serving(spark, root, sync.sync_upsert(source, target))


def sync_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the serving table with daily metrics recomputed from the events."""
    root = new_work_dir(spark, "serving_refresh")
    return _publish_serving(spark, root, sync.full_refresh(metrics.daily_metrics(_events(spark, data_dir))))


def sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _events(spark, data_dir).where(
        F.col("timestamp").isNotNull() & F.col("campaign_id").isNotNull() & F.col("platform").isNotNull()
    ).select("campaign_id", F.to_date("timestamp").alias("date"), "platform")
    return sync.sync_health(keys, read_table(spark, data_dir, "serving_daily_metrics"))


def sync_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one serving upsert and return its run-log row (time, rows synced, duration, status)."""
    root = new_work_dir(spark, "sync_run_log")
    source = metrics.daily_metrics(_events(spark, data_dir))
    _publish_serving(spark, root, sync.sync_upsert(source, read_table(spark, data_dir, "serving_daily_metrics")))
    return _sync_log(spark, root)


def _event_table_notices(events: DataFrame) -> DataFrame:
    """One append notice per UTC day of loaded events (each day's load is a commit of the event table)."""
    commits = events.where(F.col("processed_at").isNotNull()).groupBy(F.to_date("processed_at")).agg(
        F.max("processed_at").alias("committed_at")).select(F.lit("append").alias("operation"), "committed_at")
    return sync.change_notices(commits, "campaign_events")


def sync_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream change notices; each load of the event table runs one serving upsert of the days it touched.

    Notices come from the event table's daily loads and the profile table's
    commits; only the former trigger a sync.  A sync recomputes whole days from the
    events, so notices may arrive in any order or twice.  Returns the run log, one row
    per sync.
    """
    root = new_work_dir(spark, "sync_on_change")
    events = _events(spark, data_dir)
    notices = _event_table_notices(events).unionByName(
        sync.change_notices(versioning.table_history(profile_history(spark, data_dir), "user_id"), "user_profiles"))
    notices.select("message").write.text(f"{root}/notices")
    serving = read_table(spark, data_dir, "serving_daily_metrics")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal serving
        loads = batch.where(F.col("table") == "campaign_events").select(F.to_date("timestamp").alias("day")).orderBy("day")
        for load in loads.collect():
            touched = events.where(F.to_date("processed_at") == F.lit(load.day)).select(F.to_date("timestamp").alias("day")).distinct()
            # One row per day of the calendar at most: sent to the events, which then stay where they are.
            source = metrics.daily_metrics(events.join(F.broadcast(touched), F.to_date("timestamp") == F.col("day"), "left_semi"))
            serving = _publish_serving(spark, root, sync.sync_upsert(source, serving))

    stream = spark.readStream.text(f"{root}/notices").select(
        F.from_json("value", "table STRING, operation STRING, timestamp STRING").alias("n")).select("n.*")
    q = (stream.writeStream.option("checkpointLocation", f"{root}/_checkpoints/notices")
         .trigger(availableNow=True).foreachBatch(on_batch).start())
    streams.run_available(q)
    return _sync_log(spark, root)


# --- event table upkeep --------------------------------------------------------------------

def event_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched events (latest profile and campaign attributes) partitioned like the event table."""
    root = new_work_dir(spark, "enriched_events")
    out = enrich.enrich_events(_events(spark, data_dir), read_table(spark, data_dir, "user_profiles"),
                               read_table(spark, data_dir, "campaigns"))
    cols = ["event_id", "user_id", "campaign_id", "event_type", "platform", "timestamp", "revenue", "country",
            "user_age", "user_gender", "user_country", "user_device_type", "user_premium", "campaign_name",
            "campaign_type", "campaign_budget", "processed_at", "enriched_at"]
    # Stored events carry no log time of their message.
    stored = out.withColumn("kafka_timestamp", F.lit(None).cast("timestamp")).select(*ENRICHED_EVENTS.fieldNames())
    path = f"{root}/enriched_events"
    tables.write_partitioned(stored, path, tables.EVENT_PARTITIONS)
    with tables.listed_per_core(spark):
        return spark.read.schema(ENRICHED_EVENTS).parquet(path).select(*cols)


DEDUPLICATED_EVENTS = StructType(EVENTS_WITH_DATE.fields + columns("copies BIGINT").fields)


def deduplicate_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One row per event_id (latest processed copy) with its copy count, upserted into the lasting event table."""
    kept = lake.DatedTable(spark, table or lasting_name(data_dir, "unique_events"), DEDUPLICATED_EVENTS, "event_date")
    kept.upsert(tables.with_event_date(tables.newest_per_event(_events(spark, data_dir), count_as="copies")), ["event_id"])
    cols = ["event_id", "user_id", "campaign_id", "event_type", "platform", "timestamp", "revenue", "processed_at"]
    return kept.read().select(*cols, "copies")


def event_retention_job(spark: SparkSession, data_dir: str, as_of: str = CALENDAR.as_of,
                        days: int = CALENDAR.retention_days, table: str | None = None) -> DataFrame:
    """Remove events processed more than ``days`` before ``as_of``, rewriting only the days that have some; report their number."""
    kept = event_table(spark, data_dir, table or lasting_name(data_dir, "retained_events"))
    removed = kept.delete(tables.processed_before(ts(as_of), days))
    spark.createDataFrame([(removed, kept.read().count())], "rows_removed BIGINT, rows_kept BIGINT").write.json(
        f"{new_work_dir(spark, 'retention')}/report")
    return kept.read().select("event_id", "campaign_id", "event_type", "timestamp", "processed_at")


def event_table_repartition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the event table to (event_date, campaign, platform, type) partitions, then switch readers."""
    root = new_work_dir(spark, "repartition")
    name = load_event_table(spark, data_dir, root)
    path = f"{root}/campaign_events_by_day"
    new_name = name + "_by_day"
    # Registered while still empty, since registering lists all folders; readers come with the view.
    tables.register_table(spark, new_name, path, EVENTS_WITH_DATE, tables.EVENT_DAY_PARTITIONS)
    tables.write_partitioned(spark.table(name), path, tables.EVENT_DAY_PARTITIONS, together=2)
    reader = name + "_current"
    with tables.listed_per_core(spark):
        spark.sql(f"CREATE OR REPLACE VIEW {reader} AS SELECT * FROM {new_name}")
        return spark.table(reader).select("event_id", "campaign_id", "platform", "event_type", "timestamp", "event_date")


def compact_event_files(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rewrite the days of the event table that lie in small files into ~128 MB files, same partitions."""
    kept = event_table(spark, data_dir, table or lasting_name(data_dir, "compacted_events"), clustered=False)
    kept.compact()
    return kept.read().select("event_id", "campaign_id", "event_type", "timestamp", "processed_at")


def attribution_backfill(spark: SparkSession, data_dir: str, user: str | None = None, table: str | None = None) -> DataFrame:
    """Add five attribution columns in place and set three of them for one user's events (the busiest if none is given).

    Adding columns rewrites no file: they read as NULL there.  The update is one new
    version of the table, which rewrites only the days with events of this user.
    """
    from adpulse.plans.reports import busiest

    kept = event_table(spark, data_dir, table or lasting_name(data_dir, "backfilled_events"))
    kept.add_columns({c: "STRING" for c in EVENT_ATTRIBUTION_COLUMNS})
    user = busiest(_events(spark, data_dir), "user_id") if user is None else user
    kept.update(F.col("user_id") == F.lit(user), {
        "attribution_source": F.lit("organic"), "user_segment": F.lit("high_value"), "experiment_variant": F.lit("control")})
    return kept.read().select("event_id", "user_id", *EVENT_ATTRIBUTION_COLUMNS)


def correct_day_overwrite(spark: SparkSession, data_dir: str, on: str = CALENDAR.report_day) -> DataFrame:
    """Overwrite one day with one row per event (latest processed copy) as a new version; keep version 1."""
    root = new_work_dir(spark, "day_overwrite")
    cols = ["event_id", "campaign_id", "event_type", "timestamp", "processed_at"]
    events = _events(spark, data_dir)
    d = day(on)
    path = f"{root}/campaign_events"
    tables.with_event_date(events).withColumn("_version", F.lit(1)).write.partitionBy("_version", "event_date").parquet(path)
    v1 = spark.read.parquet(path).where(F.col("_version") == 1)
    corrected = tables.newest_per_event(v1.where(F.col("event_date") == d).select(*events.columns))
    (tables.with_event_date(corrected).withColumn("_version", F.lit(2))
     .write.mode("append").partitionBy("_version", "event_date").parquet(path))
    return overwritten_version(spark, path, 2).select(*cols)


def overwritten_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """A day-partitioned table as of ``version``: each day from the newest version at or below it."""
    rows = spark.read.parquet(path).where(F.col("_version") <= version)
    # One row per (day, version): bounded by the calendar, safe to broadcast.
    newest = rows.select("event_date", "_version").distinct().groupBy("event_date").agg(F.max("_version").alias("_v"))
    return rows.join(F.broadcast(newest), rows["event_date"].eqNullSafe(newest["event_date"]) & (rows["_version"] == newest["_v"])).select(rows["*"])


def reshape_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen profile integers to BIGINT and drop preferences, by writing a new table and switching to it."""
    root = new_work_dir(spark, "reshape")
    out = tables.widen_columns(read_table(spark, data_dir, "user_profiles"),
                               {"age": "bigint", "total_events": "bigint", "total_sessions": "bigint"}, ["preferences"])
    path = f"{root}/user_profiles_v2"
    out.write.parquet(path)
    name = f"{DATABASE}_{_run_tag(root)}.user_profiles"
    tables.register_table(spark, name, path, out.schema, [])
    return spark.table(name).select("user_id", "age", "total_events", "total_sessions", "updated_at")


# --- profiles --------------------------------------------------------------------------------

PROFILE_COLUMNS = ["user_id", "age", "gender", "country", "language", "platform", "registration_date", "last_active",
                   "total_revenue", "total_events", "preferences", "premium_user", "total_sessions", "device_type",
                   "updated_at"]


def profile_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one current valid profile per user (newest update wins); invalid rows go aside with reasons."""
    root = new_work_dir(spark, "profile_upsert")
    checked = validate_profiles(read_table(spark, data_dir, "user_profiles"))
    checked.where(~F.col("valid")).write.parquet(f"{root}/rejected_profiles")
    current = enrich.latest_per_key(checked.where("valid").select(*PROFILE_COLUMNS), "user_id").withColumns({
        "total_revenue": F.coalesce("total_revenue", F.lit(0.0)),
        "total_events": F.coalesce("total_events", F.lit(0)),
    })
    path = f"{root}/user_profiles"
    tables.write_partitioned(current, path, tables.PROFILE_PARTITIONS)
    return spark.read.schema(current.schema).parquet(path).select(*PROFILE_COLUMNS)


def rollback_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the profile table to its middle version, written as one more version."""
    root = new_work_dir(spark, "rollback")
    table = versioning.VersionedTable(spark, f"{root}/user_profiles_history", "user_id")
    hist = profile_history(spark, data_dir)
    table.write_history(hist)
    table.rollback(middle_version(table.history_rows()))
    return table.snapshot().select("user_id", "age", "country", "platform", "total_revenue", "total_events", "updated_at")


def change_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notice per profile-table commit, published to the notice topic's file stand-in."""
    root = new_work_dir(spark, "change_notices")
    notices = sync.change_notices(versioning.table_history(profile_history(spark, data_dir), "user_id"), "user_profiles")
    sinks.write_messages(notices.select(F.col("table_name").alias("key"), F.col("message").alias("value")),
                         f"{root}/notices")
    return notices


def daily_summary_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Daily summaries upserted into the lasting campaign_summaries table on (campaign_id, date, platform)."""
    kept = lake.DatedTable(spark, table or lasting_name(data_dir, "campaign_summaries"), CAMPAIGN_SUMMARIES, "date")
    kept.upsert(metrics.daily_summary(_events(spark, data_dir), read_table(spark, data_dir, "user_profiles")), ["campaign_id", "date", "platform"])
    return kept.read().select(*CAMPAIGN_SUMMARIES.fieldNames())


# --- messages, dead letters and exports -------------------------------------------------------

def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "event_publish")
    msgs = messages.encode_event_messages(_events(spark, data_dir))
    sinks.write_messages(msgs, f"{root}/campaign_events_topic")
    return spark.read.schema("key STRING, value STRING").json(f"{root}/campaign_events_topic")


def document_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events of replay documents as keyed messages; count documents that failed to parse."""
    root = new_work_dir(spark, "document_replay")
    docs = read_table(spark, data_dir, "replay_documents")
    msgs = messages.replay_event_messages(docs)
    sinks.write_messages(msgs, f"{root}/campaign_events_topic")
    messages.unparsed_documents(docs).agg(F.count(F.lit(1)).alias("failed_documents")).write.json(f"{root}/report")
    return spark.read.schema("doc_id STRING, position INT, key STRING, value STRING").json(f"{root}/campaign_events_topic")


def dead_letter_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route failing messages to the dead-letter sink as JSON records; pass good ones on; report counts."""
    root = new_work_dir(spark, "dead_letter_routing")
    msgs = read_table(spark, data_dir, "event_messages")
    routed = dead_letters.route_dead_letters(msgs)
    sinks.write_json_lines(dead_letters.dead_letter_envelopes(routed), f"{root}/dead_letter_queue")
    dead_letters.good_messages(msgs).write.parquet(f"{root}/good_messages")
    from adpulse.operators.parsing import parse_events_lenient
    dead_letters.processing_stats(parse_events_lenient(msgs)).write.json(f"{root}/stats")
    dlq = spark.read.schema(dead_letters.dead_letter_envelopes(routed).schema).json(f"{root}/dead_letter_queue")
    return dlq.select("original_event.topic", "original_event.partition", "original_event.offset",
                      "original_event.key", "original_event.value", "error_message",
                      F.col("failed_at").cast("timestamp").alias("failed_at"),
                      F.col("retry_count").cast("int").alias("retry_count"),
                      F.col("dlq_timestamp").cast("timestamp").alias("dlq_timestamp")).withColumns({
        "partition": F.col("partition").cast("int"), "offset": F.col("offset").cast("bigint")})


def dead_letter_triage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and classify dead letters; export them as JSON lines with per-category counts."""
    root = new_work_dir(spark, "dead_letter_triage")
    letters = read_table(spark, data_dir, "dead_letter_messages")
    decoded = dead_letters.decode_dead_letters(letters)
    sinks.write_json_lines(dead_letters.decode_dead_letters(letters, with_original=True).where("decoded"), f"{root}/export")
    dead_letters.dead_letter_stats(decoded, F.current_timestamp()).write.json(f"{root}/stats")
    return decoded


def dead_letter_reprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry dead letters: recovered events to the event sink, failures back to the dead-letter sink."""
    root = new_work_dir(spark, "dead_letter_reprocess")
    out = dead_letters.reprocess_dead_letters(read_table(spark, data_dir, "dead_letter_messages"))
    out.write.parquet(f"{root}/attempts")
    attempts = spark.read.parquet(f"{root}/attempts")
    attempts.where(F.col("outcome") == "recovered").select(
        F.col("event_id").alias("key"), F.to_json("fields").alias("value")).write.json(f"{root}/campaign_events_topic")
    attempts.where(F.col("outcome") == "failed").select(
        F.struct("topic", "partition", "offset", "key", "value").alias("original_event"), "error_message",
        F.current_timestamp().alias("failed_at"), "retry_count", F.current_timestamp().alias("dlq_timestamp"),
    ).write.json(f"{root}/dead_letter_queue")
    return attempts.select("offset", "outcome", "event_id", "retry_count")


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event-type report as CSV with a header and read it back as text."""
    root = new_work_dir(spark, "report_csv")
    report = metrics.event_type_breakdown(_events(spark, data_dir))
    sinks.write_csv(report, f"{root}/event_types")
    return sinks.read_csv_text(spark, f"{root}/event_types", ["event_type", "event_count", "total_revenue"])


def validate_behaviors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split behaviour rows into valid and rejected outputs; returns every row with its checks."""
    root = new_work_dir(spark, "validate_behaviors")
    checked = validate_behaviors(read_table(spark, data_dir, "user_behaviors"))
    checked.write.partitionBy("valid").parquet(f"{root}/behaviors")
    return spark.read.parquet(f"{root}/behaviors").select(
        "user_id", "session_id", "event_name", "timestamp", "platform", "valid", "failed")


def apply_event_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default message handler over event messages and dead letters, recording failures per row."""
    from adpulse.operators.handlers import apply_handler, decode_event_id

    root = new_work_dir(spark, "event_handler")
    msgs = read_table(spark, data_dir, "event_messages").select("topic", "partition", "offset", "value")
    dlq = read_table(spark, data_dir, "dead_letter_messages").select("topic", "partition", "offset", "value")
    out = apply_handler(msgs.unionByName(dlq), decode_event_id)
    out.write.parquet(f"{root}/handled")
    return spark.read.parquet(f"{root}/handled")


# --- lasting tables -----------------------------------------------------------------------------

def incremental_metrics_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Apply all loads of the stored events to the lasting daily metrics table; returns the table after the last one."""
    kept = incremental.metrics_table(spark, table or lasting_name(data_dir, "daily_metrics"))
    incremental.apply_loads(kept, _events(spark, data_dir))
    return incremental.current_metrics(kept)


ATTRIBUTED_EVENTS = StructType(EVENTS_WITH_DATE.fields + columns(
    "touch_event_id STRING, touch_type STRING, touch_time TIMESTAMP, attribution_campaign STRING, attribution_source STRING").fields)


def conversion_attribution_job(spark: SparkSession, data_dir: str, lookback: str = "7 days", table: str | None = None) -> DataFrame:
    """Store the events with the touch that each conversion is credited to; returns the conversions and purchases.

    Conversions and revenue per credited campaign are written as a report.
    """
    kept = lake.DatedTable(spark, table or lasting_name(data_dir, "attributed_events"), ATTRIBUTED_EVENTS, "event_date")
    kept.replace(tables.with_event_date(asof.attribute_conversions(_events(spark, data_dir), lookback)), whole=True)
    conversions = kept.read().where(F.col("event_type").isin(*asof.CONVERSION_TYPES))
    conversions.groupBy("attribution_campaign").agg(F.count(F.lit(1)).alias("conversions"), revenue_sum().alias("revenue")).write.json(
        f"{new_work_dir(spark, 'conversion_attribution')}/report")
    return conversions.select("event_id", "user_id", "campaign_id", "event_type", "timestamp", "revenue", "touch_event_id", "touch_type",
                              "touch_time", "attribution_campaign", "attribution_source")


def point_in_time_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events with the profile and campaign versions that were current when they happened."""
    path = f"{new_work_dir(spark, 'point_in_time_events')}/events"
    asof.enrich_as_of(_events(spark, data_dir), read_table(spark, data_dir, "user_profiles"), read_table(spark, data_dir, "campaigns")).write.parquet(path)
    return spark.read.parquet(path)


def invalid_click_filter_job(spark: SparkSession, data_dir: str, limit: int = 3, span: str = "1 hour", table: str | None = None) -> DataFrame:
    """Move clicks that come in bursts from the event table to one of their own; returns each campaign's click rate with and without them."""
    name = table or lasting_name(data_dir, "valid_events")
    valid, invalid = (lake.DatedTable(spark, n, EVENTS_WITH_DATE, "event_date") for n in (name, f"{name}_invalid_clicks"))
    events = tables.with_event_date(_events(spark, data_dir))
    bursts = checkpointed(click_bursts.burst_times(events, limit, span))
    invalid.replace(events.join(bursts, bursts.columns, "left_semi"), whole=True)
    valid.replace(events.join(bursts, bursts.columns, "left_anti"), whole=True)
    return click_bursts.click_rates(valid.read(), invalid.read())


def serving_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving table with metrics recomputed from the events; the number of keys per status is written as a report."""
    root = new_work_dir(spark, "serving_reconciliation")
    sync.reconcile(metrics.daily_metrics(_events(spark, data_dir)), read_table(spark, data_dir, "serving_daily_metrics")).write.parquet(f"{root}/keys")
    keys = spark.read.parquet(f"{root}/keys")
    keys.groupBy("status").count().write.json(f"{root}/report")
    return keys


# --- streaming jobs ----------------------------------------------------------------------------

def campaign_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "campaign_stream")
    return streams.campaign_stream_job(spark, stream_table(spark, data_dir, "event_messages"), root)


def event_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "event_ingest")
    return streams.event_ingest_job(spark, stream_table(spark, data_dir, "event_messages"), root)


def campaign_state_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "campaign_state")
    return streams.campaign_state_stream_job(spark, stream_table(spark, data_dir, "campaign_events"), root)


def user_state_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "user_state")
    return streams.user_state_stream_job(spark, stream_table(spark, data_dir, "user_behaviors"), root)


def dead_letter_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "dead_letter_monitor")
    return streams.dead_letter_monitor(spark, stream_table(spark, data_dir, "dead_letter_messages"), root,
                                       CALENDAR.monitor_seconds)


def _totals_stream(spark: SparkSession, data_dir: str, totals, report, name: str) -> DataFrame:
    return streams.totals_stream_job(spark, stream_table(spark, data_dir, "campaign_events"), new_work_dir(spark, name),
                                     totals, report, name)


def approx_window_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many distinct users each campaign reached per hour, from fixed-size sketches; late rows count."""
    return _totals_stream(spark, data_dir, windows.approximate_user_totals, windows.approximate_user_report, "approx_window_users")


def event_stream_view(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "event_stream_view")
    return streams.event_stream_view_job(spark, stream_table(spark, data_dir, "event_messages"), root)


def watermark_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that 5-minute windows with a 5-second watermark miss when the event table is replayed hour by hour."""
    return replay_drops(spark, _events(spark, data_dir), new_work_dir(spark, "watermark_drops"))


def late_tolerant_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly campaign totals over the event stream; rows count however late they are."""
    return _totals_stream(spark, data_dir, windows.hourly_window_totals,
                          lambda totals: windows.late_tolerant_report(totals, ts(CALENDAR.as_of)), "late_tolerant_windows")


def stream_profile_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed events joined to the current profile table; events without a profile are dropped."""
    root = new_work_dir(spark, "profiled_event_stream")
    return streams.profiled_event_stream_job(spark, stream_table(spark, data_dir, "campaign_events"),
                                             read_table(spark, data_dir, "user_profiles"), root)


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-type counts of the event stream shown through an in-memory preview table."""
    from adpulse.operators.metrics import event_type_breakdown

    label = f"event_type_preview_{_run_tag(new_work_dir(spark, 'preview'))}"
    return streams.preview_stream(spark, event_type_breakdown(stream_table(spark, data_dir, "campaign_events")),
                                  label, mode="complete")


def dead_letter_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded dead letters with their original event, written as JSON lines and read back (the event as JSON text)."""
    root = new_work_dir(spark, "dead_letter_export")
    decoded = dead_letters.decode_dead_letters(read_table(spark, data_dir, "dead_letter_messages"), with_original=True).where("decoded")
    sinks.write_json_lines(decoded, f"{root}/export")
    as_text = StructType([StructField(f.name, StringType()) if f.name == "original_event" else f for f in decoded.schema])
    return spark.read.schema(as_text).json(f"{root}/export")


def daily_revenue_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stored revenue per campaign from the serving table, largest first."""
    return reports.daily_revenue_by_campaign(read_table(spark, data_dir, "serving_daily_metrics"))


def hourly_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly KPIs kept current over the event stream; late rows always count."""
    return _totals_stream(spark, data_dir, windows.hourly_kpi_totals, windows.hourly_kpi_report, "hourly_metrics_stream")


def window_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute campaign window metrics over the event stream, late rows included."""
    return _totals_stream(spark, data_dir, windows.window_totals, lambda totals: windows.window_report(totals).drop("event_count"),
                          "window_metrics_stream")


def conversion_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion windows per campaign-platform key over the event stream."""
    return _totals_stream(spark, data_dir, windows.conversion_totals, windows.conversion_report, "conversion_windows_stream")


def realtime_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute per campaign, platform and type metrics over the event stream."""
    return _totals_stream(spark, data_dir, windows.realtime_totals, windows.realtime_report, "realtime_metrics_stream")


def campaign_silence_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for campaigns without an event for more than an hour, kept current over the event stream."""
    return _totals_stream(spark, data_dir, silences.activity_totals, silences.silence_alerts, "campaign_silences")


def sliding_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-minute windows sliding by 5 minutes over the event stream, late rows included."""
    return _totals_stream(spark, data_dir, windows.sliding_totals, windows.window_report, "sliding_metrics_stream")


def enriched_event_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the topic with profile, device and behaviour data, published to the enriched topic's file stand-in."""
    return enriched.enriched_event_publish_job(
        spark, stream_table(spark, data_dir, "event_messages"), read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "user_behaviors"), new_work_dir(spark, "enriched_event_publish"))
