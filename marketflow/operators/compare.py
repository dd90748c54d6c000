"""Comparing tickers over a period: growth of 1.0 from a common first date.

The first date ``d0`` of a comparison is the earliest date in the period on
which *any* ticker has a return, requested or not, and every requested
ticker is divided by its own value on ``d0``.  A ticker with no value on
``d0`` is NULL throughout; a date on which no requested ticker traded stays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.bars import parse_iso_date, safe_ratio
from marketflow.operators.periods import date_range
from marketflow.schemas import COMPARISON

RESERVED_NAME = "date"


def refusal(tickers: Sequence[str]) -> str | None:
    """Why a ticker list is refused, or None: repeated names or 'date', ignoring case."""
    lowered = [t.lower() for t in tickers]
    if len(set(lowered)) != len(lowered):
        return "repeated_ticker"
    if RESERVED_NAME in lowered:
        return "reserved_name"
    return None


def comparison_dates(returns: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The distinct dates of the returns table in the period, over all tickers."""
    return date_range(returns, start, end).select("date").distinct()


def compare_returns(returns: DataFrame, tickers: Sequence[str], start: str | dt.date,
                    end: str | dt.date, trading_days: DataFrame | None = None) -> DataFrame:
    """``date, ticker, growth``: one row per comparison date and requested ticker.

    ``growth`` is ctsr on the date over ctsr on ``d0``; NULL when either is
    missing or ctsr on ``d0`` is 0.  Names match tickers exactly; an unknown
    name gives NULL rows.  A refused list or an empty period gives no rows.
    ``trading_days`` has the ``date`` of every row of any ticker; with it,
    ``returns`` needs only the requested tickers.
    """
    spark = returns.sparkSession
    tickers = list(tickers)
    if not tickers or refusal(tickers):
        return spark.createDataFrame([], COMPARISON)
    in_range = date_range(returns, start, end)
    dates = comparison_dates(returns if trading_days is None else trading_days, start, end)
    d0 = dates.select(F.min("date")).scalar()
    wanted = in_range.filter(F.col("ticker").isin(tickers)).select("date", "ticker", "ctsr")
    # One row per requested ticker at most: bounded by the request, safe to broadcast.
    baseline = F.broadcast(wanted.filter(F.col("date") == d0)
                           .select("ticker", F.col("ctsr").alias("_base")))
    grid = dates.select("date", F.explode(F.array(*[F.lit(t) for t in tickers])).alias("ticker"))
    return (grid.join(wanted, ["date", "ticker"], "left")
            .join(baseline, "ticker", "left")
            .select("date", "ticker", safe_ratio("ctsr", "_base").alias("growth")))


def growth_ranking(lines: DataFrame, tickers: Sequence[str], start: str | dt.date,
                   end: str | dt.date) -> DataFrame:
    """``ticker, growth, rank`` for every ticker of a return matrix over a period.

    ``lines`` has ``date`` and the ``cells`` of each date, cell 0 being the date.  Growth is the
    value on the period's last date in the matrix over that on its first; it and
    the rank are NULL where either is missing or the first is 0.  Growths that agree
    to six decimals share a rank.  Tickers are counted for each such growth first,
    so the running total goes over different growths and not over rows.
    """
    inside = date_range(lines, start, end)
    ends = inside.agg(F.min_by("cells", "date").alias("first"), F.max_by("cells", "date").alias("last"))
    names = lines.sparkSession.createDataFrame(
        [(i, t) for i, t in enumerate(tickers, 1)], "column_no int, ticker string")
    growths = (ends.select(F.posexplode(F.arrays_zip("first", "last")).alias("column_no", "cell"))
               .join(F.broadcast(names), "column_no")
               .select("ticker", safe_ratio(F.col("cell.last").try_cast("double"),
                                            F.col("cell.first").try_cast("double")).alias("growth"))
               .withColumn("_level", F.round("growth", 6)))
    levels = growths.where("_level IS NOT NULL").groupBy("_level").agg(F.count("*").alias("_n"))
    above = Window.orderBy(F.desc("_level")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("_level", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("rank"))
    return growths.join(ranks, "_level", "left").select("ticker", "growth", "rank")


def comparison_summary(returns: DataFrame, tickers: Sequence[str], start: str | dt.date,
                       end: str | dt.date) -> DataFrame:
    """One row: the names joined by ', ', the first and last comparison date, and their count."""
    spark = returns.sparkSession
    label = ", ".join(tickers)
    if not tickers or refusal(list(tickers)):
        dates = spark.createDataFrame([], "date date")
    else:
        dates = comparison_dates(returns, start, end)
    return dates.agg(F.lit(label).alias("tickers"), F.min("date").alias("first_date"),
                     F.max("date").alias("last_date"), F.count("date").alias("dates"))


def request_names(requests: DataFrame) -> DataFrame:
    """One row per name in each request: ``request_id, pos, name, name_key``.

    The list is split on commas and each name trimmed; ``name_key`` is the
    lower-case name used for matching.
    """
    return requests.select(
        "request_id",
        F.posexplode(F.split(F.coalesce(F.col("tickers"), F.lit("")), ",")).alias("pos", "raw"),
    ).select("request_id", "pos", F.regexp_replace("raw", r"^\s+|\s+$", "").alias("name")
             ).withColumn("name_key", F.lower("name"))


def known_tickers(returns: DataFrame) -> DataFrame:
    """The tickers of the returns table with their lower-case match key."""
    return returns.select("ticker").distinct().withColumn("name_key", F.lower("ticker"))


def request_rejects(requests: DataFrame, returns: DataFrame) -> DataFrame:
    """Requests that can't be answered, with the first failing reason.

    Checked in order: ``no_tickers`` (no list, or an empty name), ``bad_date``
    (a missing or malformed date), ``repeated_ticker`` (a name given twice,
    ignoring case), ``reserved_name`` (a name 'date') and ``unknown_ticker``
    (a name that matches no ticker, ignoring case).
    """
    names = request_names(requests)
    known = known_tickers(returns).select("name_key", F.lit(True).alias("_known")).distinct()
    matched = names.join(known, "name_key", "left")
    per_request = matched.groupBy("request_id").agg(
        F.max((F.col("name") == "").cast("int")).alias("_empty"),
        (F.count(F.lit(1)) - F.count_distinct("name_key")).alias("_repeats"),
        F.max((F.col("name_key") == RESERVED_NAME).cast("int")).alias("_reserved"),
        F.max(F.col("_known").isNull().cast("int")).alias("_unknown"))
    checked = requests.join(per_request, "request_id", "left")
    bad_date = (parse_iso_date("start_date").isNull() | parse_iso_date("end_date").isNull())
    reason = (F.when(F.col("tickers").isNull() | (F.col("_empty") == 1), F.lit("no_tickers"))
              .when(bad_date, F.lit("bad_date"))
              .when(F.col("_repeats") > 0, F.lit("repeated_ticker"))
              .when(F.col("_reserved") == 1, F.lit("reserved_name"))
              .when(F.col("_unknown") == 1, F.lit("unknown_ticker")))
    return (checked.select("request_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def compare_requests(requests: DataFrame, returns: DataFrame,
                     rejects: DataFrame | None = None, value_col: str = "ctsr") -> DataFrame:
    """Answer every request at once: ``request_id, date, ticker, growth``.

    Each request's period is expanded to its calendar days and matched to the
    trading dates of the returns table by an equi-join, so no request is
    paired with dates outside its period.  Each request's base values are
    looked up once per ticker, before its days are multiplied by its tickers.
    Names are matched ignoring case and reported in the table's spelling.
    ``value_col`` holds the values that are divided by each base value, a ``ctsr``.
    """
    if rejects is None:
        rejects = request_rejects(requests, returns)
    trading_days = returns.select("date").distinct()
    # Periods are cut to the table's own first and last date before they are
    # expanded, so a request typed with a range of centuries costs no more
    # than one covering the data.
    bounds = trading_days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return returns.sparkSession.createDataFrame(
            [], "request_id bigint, date date, ticker string, growth double")
    valid = (requests.join(rejects.select("request_id"), "request_id", "left_anti")
             .select("request_id", "tickers",
                     F.greatest(parse_iso_date("start_date"), F.lit(bounds["lo"])).alias("start"),
                     F.least(parse_iso_date("end_date"), F.lit(bounds["hi"])).alias("end"))
             .filter(F.col("start") <= F.col("end")))
    days = (valid.select("request_id", F.explode(F.sequence("start", "end")).alias("date"))
            .join(trading_days, "date"))
    first_day = days.groupBy("request_id").agg(F.min("date").alias("d0"))
    names = (request_names(valid)
             .join(known_tickers(returns), "name_key")
             .select("request_id", "ticker"))
    wanted = returns.join(names.select("ticker").distinct(), "ticker", "left_semi")
    base = wanted.select("ticker", F.col("date").alias("d0"), F.col("ctsr").alias("_base"))
    based = names.join(first_day, "request_id").join(base, ["ticker", "d0"], "left").drop("d0")
    return (days.join(based, "request_id").join(wanted, ["ticker", "date"], "left")
            .select("request_id", "date", "ticker", safe_ratio(value_col, "_base").alias("growth")))


def portfolio_growth(requests: DataFrame, lines: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """``request_id, date, holdings, growth`` of 1.0 spread equally over each request's tickers.

    ``lines`` and ``tickers`` are a return matrix.  The 1.0 is split on the period's first
    date among the tickers that have a value other than 0 there, and then left alone; a
    missing value later on counts as the ticker's latest one.  Requests that
    can't be answered give no rows.  Only the columns of requested tickers are unfolded.
    """
    names = lines.sparkSession.createDataFrame(
        [(i, t) for i, t in enumerate(tickers, 1)], "column_no int, ticker string")
    chosen = names.join(request_names(requests).select("name_key").distinct(),
                        F.lower("ticker") == F.col("name_key"), "left_semi")
    # At most one row for each column of the matrix.
    cells = (lines.select("date", F.posexplode("cells").alias("column_no", "text"))
             .join(F.broadcast(chosen), "column_no")
             .select("ticker", "date", F.col("text").try_cast("double").alias("ctsr")))
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    held = cells.withColumn("_held", F.last("ctsr", ignorenulls=True).over(so_far))
    return (compare_requests(requests, held, value_col="_held").where("growth IS NOT NULL")
            .groupBy("request_id", "date")
            .agg(F.count("*").alias("holdings"), F.avg("growth").alias("growth")))
