"""Jobs that answer return comparisons: one request, or every stored request at once.

A comparison shows how 1.0 invested in each chosen ticker grew over a
period, from the cumulative returns over the five-year lookback.  Stored
requests are answered from one stored returns table; a single comparison
computes the returns of its own tickers only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow import schemas
from marketflow.operators import compare
from marketflow.plans.daily import (AS_OF, LOOKBACK_DAYS, cumulative_returns_sql, curate,
                                    curated_matrix, lookback_closes, returns_long,
                                    stored_returns)
from marketflow.plans.universe import TRADABLE_CTE
from marketflow.session import new_work_dir
from marketflow.sources.stages import CSV_OPTIONS, export_single_csv, read_stage, write_quarantine, write_stage
from marketflow.sources.tables import read_table

# The comparison shown when no tickers are named: the first tradable symbols
# of the listing that have bar history, over the calendar year of the report date.
DEFAULT_TICKER_COUNT = 4
DEFAULT_START = "2026-01-01"
DEFAULT_END = "2026-12-31"


def default_tickers(spark: SparkSession, tables_dir: str,
                    count: int = DEFAULT_TICKER_COUNT) -> list[str]:
    """The first ``count`` tradable symbols, in listing order, that have bar lines."""
    from marketflow.operators.universe import symbols_with_history, tradable_symbols

    symbols = read_table(spark, tables_dir, "symbol_directory")
    lines = read_table(spark, tables_dir, "daily_bars")
    with_history = symbols_with_history(tradable_symbols(symbols), lines)
    return [r["ticker"] for r in with_history.orderBy("seq").limit(count).collect()]


def compare_returns(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None,
                    start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END,
                    as_of: str | dt.date = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """``date, ticker, growth`` for the requested tickers, exported as one CSV ordered by date.

    The result has one row per comparison date and requested ticker, so its
    size is set by the request, not by the table; that makes the single-file
    export safe.  The rows are returned as read back from the export.
    """
    names = list(tickers) if tickers is not None else default_tickers(spark, tables_dir)
    returns = returns_long(spark, tables_dir, as_of, days, names)
    result = compare.compare_returns(returns, names, start, end,
                                     lookback_closes(spark, tables_dir, as_of, days))
    path = new_work_dir(spark, "comparison")
    export_single_csv(result, path, ["date", "ticker"])
    return (spark.read.schema(schemas.COMPARISON).options(**CSV_OPTIONS, multiLine=True).csv(path)
            .select("date", "ticker", "growth"))


def comparison_summary(spark: SparkSession, tables_dir: str,
                       tickers: Sequence[str] | None = None,
                       start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END,
                       as_of: str | dt.date = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row: the names, first and last comparison date and number of dates."""
    names = list(tickers) if tickers is not None else default_tickers(spark, tables_dir)
    return compare.comparison_summary(lookback_closes(spark, tables_dir, as_of, days), names,
                                      start, end)


def request_rejects(spark: SparkSession, tables_dir: str, as_of: str | dt.date = AS_OF,
                    days: int = LOOKBACK_DAYS) -> DataFrame:
    """``request_id, reason`` for requests that can't be answered, from the quarantine table."""
    requests = read_table(spark, tables_dir, "comparison_requests")
    rejects = compare.request_rejects(requests, lookback_closes(spark, tables_dir, as_of, days))
    path = new_work_dir(spark, "request_rejects")
    write_quarantine(rejects, path)
    return read_stage(spark, path)


def compare_requests(spark: SparkSession, tables_dir: str, as_of: str | dt.date = AS_OF,
                     days: int = LOOKBACK_DAYS) -> DataFrame:
    """``request_id, date, ticker, growth`` for every answerable stored request."""
    requests = read_table(spark, tables_dir, "comparison_requests")
    returns = stored_returns(spark, tables_dir, new_work_dir(spark, "returns"), as_of, days)
    return compare.compare_requests(requests, returns)


def matrix_growth_ranking(spark: SparkSession, tables_dir: str,
                          start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END,
                          ) -> DataFrame:
    """``ticker, growth, rank`` for every ticker over a period, from the stored return matrix.

    The bars are read only to write the matrix; the ranking takes two of its lines.
    """
    root = new_work_dir(spark, "curated")
    curate(spark, tables_dir, root)
    lines, tickers = curated_matrix(spark, root)
    return compare.growth_ranking(lines, tickers, start, end)


def portfolio_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``request_id, date, holdings, growth``: 1.0 spread equally over each request's tickers.

    Answered from the stored return matrix.  The first row is shown as a preview.
    """
    root = new_work_dir(spark, "curated")
    curate(spark, tables_dir, root)
    lines, tickers = curated_matrix(spark, root)
    requests = read_table(spark, tables_dir, "comparison_requests")
    path = f"{root}/portfolios"
    write_stage(compare.portfolio_growth(requests, lines, tickers), path)
    result = read_stage(spark, path)
    result.orderBy("request_id", "date").show(1)
    return result


def _ticker_list_sql(tickers: Sequence[str]) -> str:
    return ", ".join("(" + str(i) + ", '" + t.replace("'", "''") + "')" for i, t in enumerate(tickers))


# The default request in DuckDB: the first tradable symbols with bar lines, in listing order.
DEFAULT_REQUEST_CTE = f"""{TRADABLE_CTE},
req AS (
  SELECT row_number() OVER (ORDER BY seq) AS pos, ticker FROM tradable
  WHERE ticker IN (SELECT ticker FROM stems) ORDER BY seq LIMIT {DEFAULT_TICKER_COUNT}
)"""


def _request_cte(tickers: Sequence[str] | None) -> str:
    if tickers is None:
        return DEFAULT_REQUEST_CTE
    return f"req(pos, ticker) AS (VALUES {_ticker_list_sql(tickers)})"


def compare_returns_sql(tickers: Sequence[str] | None = None, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> str:
    """DuckDB SQL of :func:`compare_returns` for an accepted ticker list (None: the default)."""
    return f"""WITH {cumulative_returns_sql()}, {_request_cte(tickers)},
d AS (SELECT DISTINCT date FROM r WHERE date BETWEEN DATE '{start}' AND DATE '{end}'),
base AS (SELECT r.ticker, r.ctsr FROM r WHERE r.date = (SELECT min(date) FROM d))
SELECT d.date, req.ticker, r.ctsr / nullif(base.ctsr, 0) AS growth
FROM d CROSS JOIN req
LEFT JOIN r ON r.date = d.date AND r.ticker = req.ticker
LEFT JOIN base ON base.ticker = req.ticker"""


def comparison_summary_sql(tickers: Sequence[str] | None = None, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> str:
    """DuckDB SQL of :func:`comparison_summary` for an accepted ticker list (None: the default)."""
    return f"""WITH {cumulative_returns_sql()}, {_request_cte(tickers)},
d AS (SELECT DISTINCT date FROM r WHERE date BETWEEN DATE '{start}' AND DATE '{end}')
SELECT (SELECT string_agg(ticker, ', ' ORDER BY pos) FROM req) AS tickers,
       min(date) AS first_date, max(date) AS last_date, count(date) AS dates FROM d"""


COMPARE_RETURNS_SQL = compare_returns_sql()
COMPARISON_SUMMARY_SQL = comparison_summary_sql()


MATRIX_GROWTH_RANKING_SQL = f"""WITH {cumulative_returns_sql()},
ends AS (
  SELECT min(date) AS d0, max(date) AS d1 FROM r
  WHERE date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'
),
growths AS (
  SELECT t.ticker, b.ctsr / nullif(a.ctsr, 0) AS growth
  FROM (SELECT DISTINCT ticker FROM r) t CROSS JOIN ends
  LEFT JOIN r a ON a.ticker = t.ticker AND a.date = d0
  LEFT JOIN r b ON b.ticker = t.ticker AND b.date = d1
  WHERE d0 IS NOT NULL
)
SELECT ticker, growth,
       CASE WHEN growth IS NOT NULL
            THEN rank() OVER (ORDER BY round(growth, 6) DESC NULLS LAST) END AS rank
FROM growths"""

REQUEST_NAMES_CTE = """
names AS (
  SELECT request_id, trim(name) AS name, lower(trim(name)) AS name_key
  FROM (SELECT request_id, unnest(string_split(coalesce(tickers, ''), ',')) AS name
        FROM comparison_requests)
),
known AS (SELECT DISTINCT lower(ticker) AS name_key FROM r),
checks AS (
  SELECT n.request_id,
         max(CASE WHEN n.name = '' THEN 1 ELSE 0 END) AS empty_name,
         count(*) - count(DISTINCT n.name_key) AS repeats,
         max(CASE WHEN n.name_key = 'date' THEN 1 ELSE 0 END) AS reserved,
         max(CASE WHEN k.name_key IS NULL THEN 1 ELSE 0 END) AS unknown
  FROM names n LEFT JOIN known k ON k.name_key = n.name_key
  GROUP BY n.request_id
),
rejects AS (
  SELECT q.request_id,
         CASE WHEN q.tickers IS NULL OR c.empty_name = 1 THEN 'no_tickers'
              WHEN NOT coalesce(regexp_matches(q.start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                AND try_cast(q.start_date AS DATE) IS NOT NULL, false)
                OR NOT coalesce(regexp_matches(q.end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                AND try_cast(q.end_date AS DATE) IS NOT NULL, false)
                THEN 'bad_date'
              WHEN c.repeats > 0 THEN 'repeated_ticker'
              WHEN c.reserved = 1 THEN 'reserved_name'
              WHEN c.unknown = 1 THEN 'unknown_ticker' END AS reason
  FROM comparison_requests q LEFT JOIN checks c ON c.request_id = q.request_id
)"""

REQUEST_REJECTS_SQL = f"""WITH {cumulative_returns_sql()}, {REQUEST_NAMES_CTE}
SELECT request_id, reason FROM rejects WHERE reason IS NOT NULL"""

ANSWERED_REQUESTS_CTE = f"""{REQUEST_NAMES_CTE},
ok AS (
  SELECT q.request_id, CAST(q.start_date AS DATE) AS s, CAST(q.end_date AS DATE) AS e
  FROM comparison_requests q JOIN rejects j ON j.request_id = q.request_id
  WHERE j.reason IS NULL
),
days AS (SELECT DISTINCT ok.request_id, r.date FROM ok JOIN r ON r.date BETWEEN ok.s AND ok.e),
d0 AS (SELECT request_id, min(date) AS d0 FROM days GROUP BY request_id),
wanted AS (
  SELECT DISTINCT n.request_id, t.ticker
  FROM names n JOIN (SELECT DISTINCT ticker FROM r) t ON lower(t.ticker) = n.name_key
  WHERE n.request_id IN (SELECT request_id FROM ok)
)"""

COMPARE_REQUESTS_SQL = f"""WITH {cumulative_returns_sql()}, {ANSWERED_REQUESTS_CTE}
SELECT days.request_id, days.date, w.ticker, cur.ctsr / nullif(b.ctsr, 0) AS growth
FROM days JOIN d0 ON d0.request_id = days.request_id
JOIN wanted w ON w.request_id = days.request_id
LEFT JOIN r cur ON cur.ticker = w.ticker AND cur.date = days.date
LEFT JOIN r b ON b.ticker = w.ticker AND b.date = d0.d0"""

PORTFOLIO_GROWTH_SQL = f"""WITH {cumulative_returns_sql()}, {ANSWERED_REQUESTS_CTE},
held AS (
  SELECT w.request_id, w.ticker, r.ctsr AS base
  FROM wanted w JOIN d0 ON d0.request_id = w.request_id
  JOIN r ON r.ticker = w.ticker AND r.date = d0.d0
  WHERE r.ctsr <> 0
),
cells AS (
  SELECT days.request_id, days.date, held.ticker, held.base
  FROM days JOIN held ON held.request_id = days.request_id
)
SELECT c.request_id, c.date, count(*) AS holdings, avg(r.ctsr / c.base) AS growth
FROM cells c ASOF JOIN r ON r.ticker = c.ticker AND r.date <= c.date
GROUP BY c.request_id, c.date"""
