"""Raw price messages: decoding into typed ticks, and the quarantine of the rest.

A message is a valid tick when its payload is present, at most 1,000,000
UTF-8 bytes, a JSON object, and has a numeric ``time``, a string ``ticker``
and a finite numeric ``price``.  Each payload is parsed once, on the
executors, in one projection; these functions work on batch and streaming
frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.ticks import (MAX_PAYLOAD_BYTES, is_oversize, parse_payload,
                                        reject_reason, tick_values)


def classify_messages(messages: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """``msg_offset, reason, ts, ticker, price``; ``reason`` is NULL for a valid tick.

    Three projections: parse each payload once, read the typed values from
    the parsed column, then check them.  Keeping the parse in its own column
    stops the optimizer from inlining it into every field that reads it.
    """
    parsed = messages.select("msg_offset", F.col("payload").isNull().alias("_empty"),
                             is_oversize("payload", max_bytes).alias("_oversize"),
                             parse_payload("payload", max_bytes).alias("_doc"))
    values = parsed.select("msg_offset", "_empty", "_oversize",
                           tick_values("_doc").alias("_v")).select(
        "msg_offset", "_empty", "_oversize", "_v.is_object", "_v.ts", "_v.ticker", "_v.price")
    reason = reject_reason(F.col("_empty"), F.col("_oversize"), F.col("is_object"), F.col("ts"),
                           F.col("ticker"), F.col("price"))
    return values.select("msg_offset", reason.alias("reason"), "ts", "ticker", "price")


def _keep_rows(classified: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    """The rows of ``classified`` where ``keep`` holds, with ``columns``.

    Rows are kept by exploding a one-element array, or NULL, rather than by
    a filter.  The optimizer pushes a filter below the projections, rewrites
    it in terms of the parsed payload and evaluates that once per reference
    outside generated code; a generator stays above the projections.
    """
    return classified.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))


def decode_ticks(messages: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Valid ticks as ``msg_offset, ts, ticker, price``; redelivered copies stay separate."""
    return _keep_rows(classify_messages(messages, max_bytes), F.col("reason").isNull(),
                      ["msg_offset", "ts", "ticker", "price"])


def message_rejects(messages: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Messages that are not valid ticks, as ``msg_offset, reason`` (first failing check)."""
    return _keep_rows(classify_messages(messages, max_bytes), F.col("reason").isNotNull(),
                      ["msg_offset", "reason"])


def quotes_to_ticks(quotes: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Quotes as ticks: like :func:`decode_ticks`, but a quote needs no time of its own.

    ``ts`` is the arrival time ``received_at`` where the payload has no numeric ``time``.
    """
    parsed = quotes.select("msg_offset", "received_at",
                           parse_payload("payload", max_bytes).alias("_doc"))
    values = parsed.select("msg_offset", "received_at", tick_values("_doc").alias("_v")).select(
        "msg_offset", F.coalesce("_v.ts", "received_at").alias("ts"), "_v.ticker", "_v.price",
        "_v.is_object")
    usable = F.col("is_object") & F.col("ticker").isNotNull() & F.col("price").isNotNull()
    return _keep_rows(values, usable, ["msg_offset", "ts", "ticker", "price"])
