"""Column expressions: parsing, safe arithmetic, time conversion and tick JSON."""

from marketflow.functions.bars import (adjusted_price, parse_decimal, parse_integer,
                                       parse_trade_date, safe_ratio, ticker_from_file_name,
                                       ticker_from_path)
from marketflow.functions.ticks import (parse_payload, tick_values, reject_reason, encode_tick, event_time,
                                        is_finite_number)
from marketflow.functions.forecast import extrapolation_weights, next_price_from_lags, \
    next_price_from_window

__all__ = [
    "adjusted_price", "parse_decimal", "parse_integer", "parse_trade_date", "safe_ratio",
    "ticker_from_file_name", "ticker_from_path", "parse_payload", "tick_values", "reject_reason", "encode_tick",
    "event_time", "is_finite_number", "extrapolation_weights", "next_price_from_lags",
    "next_price_from_window",
]
