"""Parsing of daily bar text and safe arithmetic on prices.

The bar files carry every value as text.  Parsing is strict and never raises,
so a junk value becomes NULL instead of failing the job (ANSI mode included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  'nan', 'inf', empty text and anything else fail.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integer: optional sign and digits.
INTEGER_NUMBER = r"^[+-]?[0-9]+$"
# A trade date: YYYY-MM-DD at the start, then nothing or a space and anything.
TRADE_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( .*)?$"
# A date parameter or request field: exactly YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ticker_from_file_name(file_name: Column | str, word_only: bool = False) -> Column:
    """The ticker named by a bar file: the file name without its final ``.csv``.

    The whole stem is kept, dots, dashes and plus signs included.  With
    ``word_only`` only a stem of word characters counts and any other name
    gives the empty string.
    """
    name = _col(file_name)
    if word_only:
        return F.regexp_extract(name, r"^(\w+)[.]csv$", 1)
    return F.when(name.endswith(".csv"),
                  name.substr(F.lit(1), F.length(name) - F.lit(4))).otherwise(name)


def ticker_from_path(path: Column | str, word_only: bool = False) -> Column:
    """The ticker of a bar file given its full, percent-encoded path or URI.

    File paths arrive percent-encoded, but a plus sign stays literal, so it is
    protected before decoding.
    """
    base = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    decoded = F.url_decode(F.regexp_replace(base, r"[+]", "%2B"))
    return ticker_from_file_name(decoded, word_only)


def parse_trade_date(text: Column | str) -> Column:
    """The calendar date a bar line starts with, or NULL when it has none.

    ``2024-01-05`` and ``2024-01-05 00:00:00-05:00`` both give 2024-01-05;
    an impossible date such as ``2023-02-30`` gives NULL.
    """
    t = _col(text)
    return F.when(t.rlike(TRADE_DATE), F.regexp_extract(t, TRADE_DATE, 1).try_cast("date"))


def parse_iso_date(text: Column | str) -> Column:
    """A date written exactly as YYYY-MM-DD, else NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def parse_decimal(text: Column | str) -> Column:
    """A finite decimal number as a double, else NULL (empty text, 'nan', junk)."""
    t = _col(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_NUMBER) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_integer(text: Column | str) -> Column:
    """An integer as a bigint, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_NUMBER), t.try_cast("bigint"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``, NULL for a zero or NULL divisor."""
    return F.try_divide(_col(numerator), _col(denominator))


def adjusted_price(price: Column | str, decimals: int = 2) -> Column:
    """A price rounded to ``decimals`` places, ties to even (banker's rounding)."""
    scale = F.lit(10.0 ** decimals)
    return F.rint(_col(price) * scale) / scale
