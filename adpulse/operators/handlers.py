"""Running user code on each message, one failure never stopping the rest.

The handler is plain Python on one message's fields; it runs inside
``mapInPandas`` on Arrow batches, so Spark distributes the work and a raised
exception becomes an error column on that row instead of failing the task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

HANDLED_SCHEMA = ("topic STRING, partition INT, offset BIGINT, ok BOOLEAN, result STRING, error STRING")


def apply_handler(messages: DataFrame, handler: Callable[[dict], object]) -> DataFrame:
    """Call ``handler(message_dict)`` per row; results become text, exceptions become ``error``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ok, results, errors = [], [], []
            for record in batch.to_dict("records"):
                try:
                    value = handler(record)
                    ok.append(True)
                    results.append(None if value is None else str(value))
                    errors.append(None)
                except Exception as exc:
                    ok.append(False)
                    results.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({
                "topic": batch["topic"], "partition": batch["partition"], "offset": batch["offset"],
                "ok": ok, "result": results, "error": errors,
            })

    return messages.mapInPandas(run, HANDLED_SCHEMA)


def decode_event_id(message: dict) -> str:
    """Default handler: decode the JSON value and return its event id (unwrapping ``value`` objects)."""
    body = json.loads(message["value"])
    if not isinstance(body, dict):
        raise ValueError("message value is not a JSON object")
    if isinstance(body.get("value"), dict):
        body = body["value"]
    if "original_event" in body and isinstance(body["original_event"], dict):
        inner = body["original_event"].get("value")
        body = inner if isinstance(inner, dict) else json.loads(inner)
    return body["event_id"]
