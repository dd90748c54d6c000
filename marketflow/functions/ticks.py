"""Price tick JSON: strict decoding of raw payloads, encoding and event time.

A payload is parsed once into one VARIANT value per expected key, so the JSON
type of each value is known: a quoted number is a string, not a number, and a
``NaN`` token is a (non-finite) number rather than a syntax error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The keys a tick carries, parsed as VARIANT.  The parser stops after the first
# JSON value, so a payload is read as the first of exactly two list elements:
# text after the object then breaks the list.  The second element is a seal that a
# payload can't bring along: its own checksum.
_PARSE_SCHEMA = "array<struct<time variant, ticker variant, price variant>>"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# Largest payload accepted, in UTF-8 bytes.
MAX_PAYLOAD_BYTES = 1_000_000



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_json_number(value: Column) -> Column:
    kind = _json_type(value)
    return (kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
            | kind.startswith("DECIMAL"))


def is_finite_number(value: Column | str) -> Column:
    """True for a double that is neither NaN nor infinite."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


def is_oversize(payload: Column | str, max_bytes: int = MAX_PAYLOAD_BYTES) -> Column:
    """True for a payload longer than ``max_bytes`` UTF-8 bytes; 0 means no limit."""
    if max_bytes <= 0:
        return F.lit(False)
    return F.octet_length(_col(payload)) > F.lit(max_bytes)


def parse_payload(payload: Column | str, max_bytes: int = MAX_PAYLOAD_BYTES) -> Column:
    """The payload parsed once into one VARIANT per tick key: a list of two, and its seal.

    NULL for a NULL payload and for an oversize one, which is rejected by its
    length alone and never parsed.  Select it into its own column and derive
    the tick from that column with :func:`tick_values`, so each payload is
    parsed once however many fields are read from it.
    """
    text = _col(payload)
    seal = F.when(~is_oversize(text, max_bytes), F.md5(text))
    listed = F.concat(F.lit("["), text, F.lit(',{"ticker":"'), seal, F.lit('"}]'))
    return F.struct(F.from_json(listed, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("list"),
                    seal.alias("seal"))


def tick_values(parsed: Column | str) -> Column:
    """From a parsed payload: ``is_object``, ``ts``, ``ticker`` and ``price``.

    ``ts`` is the numeric ``time`` as an instant exact to the microsecond,
    ``ticker`` the string exactly as written and ``price`` a finite number;
    each is NULL when its key is missing or has the wrong JSON type.
    """
    both = _col(parsed)["list"]
    doc, end = F.get(both, F.lit(0)), F.get(both, F.lit(1))["ticker"]
    sealed = F.try_variant_get(end, "$", "string") == _col(parsed)["seal"]
    is_object = doc.isNotNull() & (F.size(both) == 2) & F.coalesce(sealed, F.lit(False))
    time_v, ticker_v, price_v = doc["time"], doc["ticker"], doc["price"]
    seconds = F.try_variant_get(time_v, "$", "decimal(38,9)")
    micros = F.try_multiply(seconds, F.lit(1_000_000)).try_cast("bigint")
    ts = F.when(_is_json_number(time_v), F.timestamp_micros(micros))
    ticker = F.when(_json_type(ticker_v) == "STRING",
                    F.try_variant_get(ticker_v, "$", "string"))
    raw_price = F.when(_is_json_number(price_v), F.try_variant_get(price_v, "$", "double"))
    price = F.when(is_finite_number(raw_price), raw_price)
    return F.struct(is_object.alias("is_object"), ts.alias("ts"), ticker.alias("ticker"),
                    price.alias("price"))


def reject_reason(empty: Column, oversize: Column, is_object: Column, ts: Column,
                  ticker: Column, price: Column) -> Column:
    """The first failing check of a message, or NULL for a valid tick.

    In order: ``empty``, ``oversize``, ``bad_json``, ``no_time``,
    ``no_ticker``, ``no_price``.
    """
    return (F.when(empty, F.lit("empty"))
            .when(oversize, F.lit("oversize"))
            .when(~is_object, F.lit("bad_json"))
            .when(ts.isNull(), F.lit("no_time"))
            .when(ticker.isNull(), F.lit("no_ticker"))
            .when(price.isNull(), F.lit("no_price")))


def event_time(ts: Column | str, precision: str = "second") -> Column:
    """A tick time truncated to the point store's precision (second, minute, hour...)."""
    return F.date_trunc(precision, _col(ts))


def unix_seconds_exact(ts: Column | str) -> Column:
    """Seconds since the epoch as an exact decimal with six places."""
    micros = F.unix_micros(_col(ts)).cast("decimal(20,0)")
    return (micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(20,6)")


def encode_tick(ts: Column | str, ticker: Column | str, price: Column | str) -> Column:
    """UTF-8 JSON ``{"time": <Unix seconds>, "ticker": ..., "price": ...}``.

    Time is written as an exact decimal so that decoding gives back the same
    microsecond.
    """
    return F.to_json(F.struct(unix_seconds_exact(ts).alias("time"),
                              _col(ticker).alias("ticker"), _col(price).alias("price")))
