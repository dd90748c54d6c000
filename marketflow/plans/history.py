"""Jobs on the quality and risk of the bar history: gaps, falls, look-alikes, refreshed returns.

Each SQL constant states, for DuckDB over the input tables, what the job beside it returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import cleanse, history, periods, returns, similarity
from marketflow.plans.daily import (ADJUSTED_CUMULATIVE_RETURNS_SQL, AS_OF, CLEAN_LINES_CTE,
                                    LOOKBACK_DAYS, adjusted_cumulative_returns, bar_lines,
                                    cumulative_returns_sql, curate, curated_returns)
from marketflow.session import new_work_dir
from marketflow.sources.stages import read_stage, write_stage

LAST_RUN = "2026-11-30"


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of trading days missing inside each ticker's history, to download again."""
    return history.history_gaps(cleanse.clean_closes(bar_lines(spark, tables_dir)))


HISTORY_GAPS_SQL = f"""
WITH {CLEAN_LINES_CTE},
days AS (SELECT date, row_number() OVER (ORDER BY date) AS no
         FROM (SELECT DISTINCT date FROM clean_closes)),
spans AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM clean_closes GROUP BY ticker),
missing AS (
  SELECT s.ticker, d.date, d.no - row_number() OVER (PARTITION BY s.ticker ORDER BY d.date) AS stretch
  FROM spans s JOIN days d ON d.date BETWEEN s.lo AND s.hi
  ANTI JOIN clean_closes c ON c.ticker = s.ticker AND c.date = d.date
)
SELECT ticker, min(date) AS from_date, max(date) AS to_date, count(*) AS days
FROM missing GROUP BY ticker, stretch
"""


def deepest_falls(spark: SparkSession, tables_dir: str, as_of: str | dt.date = AS_OF,
                  days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each ticker's deepest fall from an earlier high in the lookback, and when it recovered."""
    return history.deepest_falls(adjusted_cumulative_returns(spark, tables_dir, as_of, days))


DEEPEST_FALLS_SQL = f"""
WITH v AS (SELECT ticker, date, round(ctsr, 9) AS v FROM ({ADJUSTED_CUMULATIVE_RETURNS_SQL})),
highs AS (SELECT *, max(v) OVER (PARTITION BY ticker ORDER BY date) AS high FROM v),
lows AS (
  SELECT ticker, date AS low_date, high, 1 - v / high AS fall FROM highs
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY 1 - v / high DESC, date) = 1
)
SELECT l.ticker, l.fall, max(v.date) FILTER (v.date < l.low_date AND v.v = l.high) AS high_date,
       any_value(l.low_date) FILTER (l.fall > 0) AS low_date,
       min(v.date) FILTER (v.date > l.low_date AND v.v >= l.high AND l.fall > 0) AS recovered_date
FROM lows l JOIN v ON v.ticker = l.ticker GROUP BY l.ticker, l.fall
"""


def similar_movers(spark: SparkSession, tables_dir: str, as_of: str | dt.date = AS_OF,
                   days: int = 365, k: int = 5, min_dates: int = 60) -> DataFrame:
    """The tickers whose daily gains moved most like each ticker's own over the last year.

    They serve to replace a holding, or to see that two holdings are one bet.  A ticker's first
    day has no gain.
    """
    clean = cleanse.clean_prices(bar_lines(spark, tables_dir), "adj_close")
    daily = returns.latest_line_per_day(periods.lookback(clean, as_of, days), "adj_close")
    gains = (returns.daily_gains(daily, "adj_close").where("prev_close IS NOT NULL AND gain IS NOT NULL")
             .select("ticker", "date", "gain"))
    path = new_work_dir(spark, "gains")
    write_stage(gains, path)
    return similarity.similar_movers(read_stage(spark, path, gains.schema), k, min_dates)


SIMILAR_MOVERS_SQL = f"""
WITH {cumulative_returns_sql('adj_close', days=365)},
moves AS (
  SELECT ticker, date, gain FROM gains
  QUALIFY gain IS NOT NULL AND row_number() OVER (PARTITION BY ticker ORDER BY date) > 1
),
pairs AS (
  SELECT a.ticker, b.ticker AS peer, corr(a.gain, b.gain) AS correlation, count(*) AS dates
  FROM moves a JOIN moves b ON a.date = b.date AND a.ticker <> b.ticker
  GROUP BY ALL
  HAVING count(*) >= 60 AND max(a.gain) - min(a.gain) > 1e-9 AND max(b.gain) - min(b.gain) > 1e-9
)
SELECT *, rank() OVER (PARTITION BY ticker ORDER BY round(correlation, 6) DESC) AS rank
FROM pairs QUALIFY rank <= 5
"""


def refresh_returns(spark: SparkSession, tables_dir: str, last_run: str | dt.date = LAST_RUN,
                    as_of: str | dt.date = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Bring the curated tables from the last run to the next and list every row that changes.

    Each run knows the bars up to its own date.  The long returns and the matrix are replaced
    together; the changes are found between the two stored tables of returns.
    """
    root = new_work_dir(spark, "curated")
    curate(spark, tables_dir, root, last_run, days, until=last_run)
    old = curated_returns(spark, root)
    curate(spark, tables_dir, root, as_of, days, until=as_of)
    return history.changed_returns(old, curated_returns(spark, root))


def _run_sql(run: str) -> str:
    """DuckDB SQL of the returns as a run on that date knows them."""
    return f"""WITH {cumulative_returns_sql(as_of=run)}
SELECT ticker, date, ctsr FROM r WHERE date <= DATE '{run}'"""


REFRESH_RETURNS_SQL = f"""
SELECT coalesce(o.ticker, n.ticker) AS ticker, coalesce(o.date, n.date) AS date,
       CASE WHEN o.ticker IS NULL THEN 'added' WHEN n.ticker IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.ctsr AS old_ctsr, n.ctsr AS new_ctsr
FROM ({_run_sql(LAST_RUN)}) o FULL JOIN ({_run_sql(AS_OF)}) n
  ON n.ticker = o.ticker AND n.date = o.date
WHERE o.ticker IS NULL OR n.ticker IS NULL
   OR abs(o.ctsr - n.ctsr) > 1e-9 * greatest(abs(o.ctsr), abs(n.ctsr))
"""
