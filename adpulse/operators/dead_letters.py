"""Dead-letter routing, decoding, triage and retry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import error_category, json_get, json_kind, json_text_is_object, json_value
from adpulse.operators.parsing import lenient_parse

UNKNOWN_ERROR_MESSAGE = "Unknown error"
INTEGRAL_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def route_dead_letters(messages: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Dead-letter records for messages that fail the lenient parse; passing messages are dropped."""
    run_time = F.current_timestamp() if run_time is None else run_time
    return (
        lenient_parse(messages).withColumnRenamed("error", "error_message")
        .where(F.col("error_message").isNotNull())
        .select("topic", "partition", "offset", "key", "value", "error_message",
                run_time.alias("failed_at"), F.lit(0).alias("retry_count"), run_time.alias("dlq_timestamp"))
    )


def good_messages(messages: DataFrame) -> DataFrame:
    """Messages that pass the lenient parse, unchanged."""
    cols = messages.columns
    return lenient_parse(messages, prefix="_").where(F.col("_error").isNull()).select(*cols)


def dead_letter_envelopes(dead_letters: DataFrame) -> DataFrame:
    """Dead letters in the nested shape of the dead-letter topic: the original envelope plus triage fields."""
    return dead_letters.select(
        F.struct("topic", "partition", "offset", "key", "value").alias("original_event"),
        "error_message", "failed_at", "retry_count", "dlq_timestamp",
    )


def processing_stats(parsed: DataFrame) -> DataFrame:
    """processed_count, error_count and success_rate (percent, unrounded, 0 when empty)."""
    agg = parsed.agg(
        F.count_if(F.col("error").isNull()).alias("processed_count"),
        F.count_if(F.col("error").isNotNull()).alias("error_count"),
    )
    total = F.col("processed_count") + F.col("error_count")
    return agg.withColumn(
        "success_rate", F.when(total > 0, F.col("processed_count") / total * 100.0).otherwise(F.lit(0.0)))


def _retry_count(v: Column) -> Column:
    f = json_get(v, "retry_count")
    sch = F.schema_of_variant(f)
    as_int = F.when(sch.isin(*INTEGRAL_KINDS), F.variant_get(f, "$", "bigint").try_cast("int")).when(
        sch == "STRING", F.variant_get(f, "$", "string").try_cast("int"))
    return F.coalesce(as_int, F.lit(0))


def _error_message(v: Column) -> Column:
    f = json_get(v, "error_message")
    return F.coalesce(F.when(json_kind(f) != "NULL", F.variant_get(f, "$", "string")), F.lit(UNKNOWN_ERROR_MESSAGE))


def _text_of(f: Column) -> Column:
    return F.when(json_kind(f).isin("STRING", "NUMBER", "BOOLEAN"), F.variant_get(f, "$", "string"))


def decode_dead_letters(dead_letters: DataFrame, with_original: bool = False) -> DataFrame:
    """Decode each dead letter with defaults and classify its error.

    ``with_original`` adds ``original_event`` (a VARIANT) and ``failed_at`` as in the message:
    written as a JSON line, such a row is a dead letter again and can be retried.

    Undecodable values (NULL, not JSON, not an object) give decoded=false and
    NULL derived columns.  The JSON is parsed once per row.
    """
    staged = dead_letters.select("offset", "value", json_value(F.col("value")).alias("_v"))
    v = F.col("_v")
    orig = json_get(v, "original_event")
    inner = json_get(orig, "value")
    inner_id = F.when(json_kind(inner) == "OBJECT", _text_of(json_get(inner, "event_id")))
    event_id = F.coalesce(inner_id, _text_of(json_get(orig, "event_id")), F.lit("unknown"))
    staged = staged.select("offset", json_text_is_object(F.col("value"), v).alias("decoded"), event_id.alias("_event_id"),
                           _error_message(v).alias("_msg"), _retry_count(v).alias("_retry"),
                           *([orig.alias("original_event"), _text_of(json_get(v, "failed_at")).alias("failed_at")] if with_original else []))
    return staged.select(
        "offset", "decoded",
        F.when(F.col("decoded"), F.col("_event_id")).alias("event_id"),
        F.when(F.col("decoded"), F.col("_msg")).alias("error_message"),
        F.when(F.col("decoded"), F.col("_retry")).alias("retry_count"),
        F.when(F.col("decoded"), error_category(F.col("_msg"))).alias("category"),
        *(["original_event", "failed_at"] if with_original else []),
    )


def dead_letter_stats(decoded: DataFrame, as_of: Column) -> DataFrame:
    """Per category counts with total_decoded, processed_count, error_count and last_processed."""
    per_cat = decoded.where("decoded").groupBy("category").agg(F.count(F.lit(1)).alias("message_count"))
    totals = decoded.agg(
        F.count_if(F.col("decoded")).alias("total_decoded"),
        F.count_if(~F.col("decoded")).alias("error_count"),
        F.count(F.lit(1)).alias("messages"),
    )
    return per_cat.crossJoin(totals).select(
        "category", "message_count", "total_decoded", F.col("total_decoded").alias("processed_count"),
        "error_count", F.when(F.col("messages") > 0, as_of).alias("last_processed"),
    )


def category_counts(decoded: DataFrame) -> DataFrame:
    """Live monitor counts: one row per category, plus 'undecodable' for messages that did not decode."""
    label = F.when(F.col("decoded"), F.col("category")).otherwise(F.lit("undecodable"))
    return decoded.groupBy(label.alias("category")).agg(F.count(F.lit(1)).alias("message_count"))


def reprocess_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Retry each dead letter's original event through the lenient parse.

    outcome is 'recovered', 'failed' (retry_count + 1) or 'undecodable'.  The
    recovered event's fields are returned as a text map for the event sink.
    """
    staged = dead_letters.withColumn("_v", json_value(F.col("value")))
    v = F.col("_v")
    orig = json_get(v, "original_event")
    cand = json_get(orig, "value")
    kind = json_kind(cand)
    staged = staged.withColumns({
        "_decodable": json_text_is_object(F.col("value"), v) & orig.isNotNull(),
        "_text": F.when(kind == "OBJECT", F.to_json(cand)).when(kind == "STRING", F.variant_get(cand, "$", "string")),
        "_old": _retry_count(v),
    })
    parsed = lenient_parse(staged, "_text", prefix="_c_")
    ok = F.col("_text").isNotNull() & F.col("_c_error").isNull()
    decodable = F.col("_decodable")
    outcome = F.when(~decodable, F.lit("undecodable")).when(ok, F.lit("recovered")).otherwise(F.lit("failed"))
    return parsed.select(
        "topic", "partition", "offset", "key", "value",
        outcome.alias("outcome"),
        F.when(decodable & ok, F.try_element_at("_c_event", F.lit("event_id"))).alias("event_id"),
        F.when(~decodable, F.lit(None).cast("int")).when(ok, F.col("_old")).otherwise(F.col("_old") + 1).alias("retry_count"),
        F.when(decodable & ok, F.col("_c_fields")).alias("fields"),
        F.when(decodable & ~ok, F.coalesce(F.col("_c_error"), F.lit("original event is missing"))).alias("error_message"),
    )
