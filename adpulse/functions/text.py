"""String, time-key and JSON expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error categories of dead letters, checked in this order on the lower-cased message.
ERROR_CATEGORY_RULES = [
    (("validation", "invalid"), "validation_error"),
    (("timeout",), "timeout_error"),
    (("connection", "network"), "network_error"),
    (("permission", "access"), "permission_error"),
    (("not found", "missing"), "not_found_error"),
]
UNKNOWN_ERROR = "unknown_error"


def error_category(message) -> Column:
    """Category of an error text by substring, first match wins, else ``unknown_error``."""
    low = F.lower(F.col(message) if isinstance(message, str) else message)
    out = F.lit(UNKNOWN_ERROR)
    for words, category in reversed(ERROR_CATEGORY_RULES):
        hit = F.lit(False)
        for w in words:
            hit = hit | low.contains(w)
        out = F.when(hit, F.lit(category)).otherwise(out)
    return out


def campaign_platform_key(campaign="campaign_id", platform="platform") -> Column:
    """``<campaign>_<platform>``, NULL parts as empty text."""
    return F.concat(F.coalesce(F.col(campaign), F.lit("")), F.lit("_"), F.coalesce(F.col(platform), F.lit("")))


def hour_label(ts="timestamp") -> Column:
    return F.date_format(F.col(ts), "yyyy-MM-dd HH:00:00")


def iso_millis(ts) -> Column:
    """ISO-8601 UTC text with milliseconds, e.g. 2026-03-02T10:00:00.000Z."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def event_time_keys(ts="timestamp") -> dict[str, Column]:
    """epoch_ms, hour_label, event_date and iso_time of a UTC timestamp."""
    c = F.col(ts)
    return {
        "epoch_ms": F.unix_millis(c),
        "hour_label": hour_label(ts),
        "event_date": F.to_date(c),
        "iso_time": iso_millis(c),
    }


ISO_TIME = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?)?\s*$"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_iso_timestamp(text) -> Column:
    """ISO-8601 text (T or space, optional zone; no zone is UTC) to a timestamp, NULL when invalid.

    The whole text must have that form: Spark would also take a time alone, or the name of a region as zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    plain = F.translate(F.regexp_replace(c, r"([+-]\d{2})(\d{2})\s*$", "$1:$2"), ",z", ".Z")
    return F.when(c.rlike(ISO_TIME), plain.try_cast("timestamp"))


def parse_number(text) -> Column:
    """Decimal text such as ``12.50`` or ``1e3`` to a double, NULL for anything else.

    Spark's cast would also take ``12d``, hexadecimal numbers, ``NaN`` and ``Infinity``.
    """
    c = F.col(text) if isinstance(text, str) else text
    number = F.when(c.rlike(NUMBER), c.try_cast("double"))
    return F.when(F.abs(number) != float("inf"), number)


# --- JSON helpers over VARIANT ------------------------------------------------------------

def json_value(text) -> Column:
    """Parse JSON text to a VARIANT; NULL for invalid text, which includes anything after the first value.

    Spark's parser stops after one value.  Inside brackets the rest must parse too, and only
    as that one element; text with a closing bracket of its own is also tried inside braces.
    """
    c = F.col(text) if isinstance(text, str) else text
    listed = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    braced = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    alone = F.variant_get(listed, "$[1]", "variant").isNull() & (~c.contains("]") | braced.isNotNull())
    return F.when(alone, F.variant_get(listed, "$[0]", "variant"))


def json_kind(v) -> Column:
    """The JSON type of a VARIANT: OBJECT, ARRAY, STRING, BOOLEAN, NULL, NUMBER; NULL when absent."""
    sch = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(sch.startswith("OBJECT"), "OBJECT")
        .when(sch.startswith("ARRAY"), "ARRAY")
        .when(sch == "STRING", "STRING")
        .when(sch == "BOOLEAN", "BOOLEAN")
        .when(sch == "VOID", "NULL")
        .otherwise("NUMBER")
    )


def json_get(v, key: str) -> Column:
    """Field ``key`` of an object VARIANT as a VARIANT; SQL NULL when absent."""
    path = "$." + key if key.isidentifier() else '$["' + key + '"]'
    return F.variant_get(v, path, "variant")


def json_is_object(v) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_text_is_object(text, v) -> Column:
    """True when ``text`` parsed (to ``v``) and is a JSON object.

    Checks the first non-blank character instead of deriving the schema of the
    whole document, which costs as much as the parse itself.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(v.isNotNull() & t.rlike(r"^\s*\{"), F.lit(False))


def json_text_field(text, key: str) -> Column:
    """The string under ``key`` of the JSON object in ``text``; NULL if it is absent or no string."""
    field = json_get(json_value(text), key)
    return F.when(json_kind(field) == "STRING", F.variant_get(field, "$", "string"))
