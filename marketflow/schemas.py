"""Fixed schemas of the input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Symbol listing, one row per line of the pipe-delimited file, in file order.
SYMBOL_DIRECTORY = _struct(
    ("seq", LongType()), ("nasdaq_traded", StringType()), ("symbol", StringType()),
    ("security_name", StringType()), ("listing_exchange", StringType()),
    ("market_category", StringType()), ("etf", StringType()),
    ("round_lot_size", IntegerType()), ("test_issue", StringType()),
    ("financial_status", StringType()), ("cqs_symbol", StringType()),
    ("nasdaq_symbol", StringType()), ("nextshares", StringType()))

# Lines of the per-ticker daily bar files; every value is the CSV text.
BAR_TEXT_COLUMNS = ["date", "open", "high", "low", "close", "adj_close", "volume"]
DAILY_BARS = _struct(("file_name", StringType()), ("line_no", IntegerType()),
                     *[(c, StringType()) for c in BAR_TEXT_COLUMNS])

# Messages of the raw price topic: offset, broker arrival time and JSON text.
PRICE_MESSAGES = _struct(("msg_offset", LongType()), ("received_at", TimestampType()),
                         ("payload", StringType()))

COMPARISON_REQUESTS = _struct(
    ("request_id", LongType()), ("submitted_at", TimestampType()), ("tickers", StringType()),
    ("start_date", StringType()), ("end_date", StringType()))

INDEX_MEMBERS = _struct(
    ("seq", LongType()), ("symbol", StringType()), ("security", StringType()),
    ("sector", StringType()), ("date_added", StringType()), ("cik", StringType()))

# Typed bar lines, nothing dropped.
TYPED_BAR_LINES = _struct(
    ("ticker", StringType()), ("line_no", IntegerType()), ("date", DateType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
    ("close", DoubleType()), ("adj_close", DoubleType()), ("volume", LongType()))

# The cleansed closes stage; line_no decides between lines of one day.
CLOSES = _struct(("ticker", StringType()), ("date", DateType()), ("close", DoubleType()),
                 ("line_no", IntegerType()))

# The long cumulative-returns table.
RETURNS = _struct(("ticker", StringType()), ("date", DateType()), ("ctsr", DoubleType()))

# A decoded price tick.
TICKS = _struct(("msg_offset", LongType()), ("ts", TimestampType()),
                ("ticker", StringType()), ("price", DoubleType()))

# A tick with the prices of its ticker's count window, oldest first.
PRICE_WINDOWS = _struct(("msg_offset", LongType()), ("ts", TimestampType()),
                        ("ticker", StringType()), ("prices", ArrayType(DoubleType())))

# A stored time-series point.
POINTS = _struct(("measurement", StringType()), ("type", StringType()),
                 ("ticker", StringType()), ("ts", TimestampType()),
                 ("price", DoubleType()), ("msg_offset", LongType()))

STORED_POINTS = _struct(*[(f.name, f.dataType) for f in POINTS.fields], ("day", DateType()))

# Records of a file-backed topic: the source offset, the key and the JSON value.
TOPIC_RECORDS = _struct(("msg_offset", LongType()), ("received_at", TimestampType()),
                        ("key", StringType()), ("payload", StringType()))

# Records of a topic kept in parts.  Ticks stand beside their JSON, so that they needn't be
# parsed again; ``edge`` marks ticks that the next batch's windows begin with.
TOPIC_PARTS = _struct(*[(f.name, f.dataType) for f in TOPIC_RECORDS.fields],
                      ("ts", TimestampType()), ("price", DoubleType()),
                      ("forecast", DoubleType()), ("edge", BooleanType()))

# Partial minute bars: the first and last tick with their places, the extremes and the count.
_BAR_END = _struct(("ts", TimestampType()), ("msg_offset", LongType()), ("price", DoubleType()))
PARTIAL_BARS = _struct(("ticker", StringType()), ("minute", TimestampType()), ("first", _BAR_END),
                       ("last", _BAR_END), ("high", DoubleType()), ("low", DoubleType()),
                       ("ticks", LongType()))

COMPARISON = _struct(("date", DateType()), ("ticker", StringType()), ("growth", DoubleType()))
