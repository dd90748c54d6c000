"""The stored return matrix: one CSV, a line for each date and a column for each ticker.

The columns are data, thousands of them and with any names: some differ only in case,
are called like the date column or hold quotes.  So the matrix never becomes a table
with a column for each ticker.  It is written and read as lines, whose cells are known
by their place, and the names in the header are a table of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.sources.stages import CSV_OPTIONS

DATE_COLUMN = "date"


def number_tickers(returns: DataFrame) -> DataFrame:
    """``ticker, column_no``: all tickers by code point, numbered from 1.

    One row for each ticker, so numbering them in one task is no burden.
    """
    return (returns.select("ticker").where("ticker IS NOT NULL").distinct()
            .withColumn("column_no", F.row_number().over(Window.orderBy("ticker"))))


def write_return_matrix(returns: DataFrame, path: str) -> None:
    """Write ``ticker, date, ctsr`` as one CSV in date order; ``path`` must be new.

    A line is put together from its date's cells in column order, each after as many
    commas as columns have passed.  Numbers keep all their digits.
    """
    columns = number_tickers(returns)
    quoted = F.concat(F.lit('"'), F.replace("ticker", F.lit('"'), F.lit('""')), F.lit('"'))
    width = columns.select(F.count("*").cast("int")).scalar()
    cells = (returns.where("ctsr IS NOT NULL").join(columns, "ticker").groupBy("date")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "column_no", F.col("ctsr").cast("string").alias("text")))).alias("cells")))
    last = F.element_at("cells", -1)["column_no"]

    def with_commas(cell, place):
        before = F.when(place > 0, F.get("cells", place - 1)["column_no"]).otherwise(F.lit(0))
        return F.concat(F.repeat(F.lit(","), cell["column_no"] - before), cell["text"])

    lines = cells.select("date", F.concat(
        F.col("date").cast("string"), F.array_join(F.transform("cells", with_commas), ""),
        F.repeat(F.lit(","), width - last)).alias("line"))
    header = columns.agg(F.array_sort(F.collect_list(F.struct("column_no", quoted.alias("name"))))
                         .alias("names")).select(
        F.lit(None).cast("date").alias("date"),
        F.array_join(F.concat(F.array(F.lit(DATE_COLUMN)), F.col("names.name")), ",").alias("line"))
    # Dates times tickers of one market: the file is bounded by its calendar and its listing.
    (header.union(lines).repartition(1).sortWithinPartitions(F.asc_nulls_first("date"))
     .select("line").write.text(path))


def matrix_tickers(spark: SparkSession, path: str) -> list[str]:
    """The tickers in the header of a stored matrix, in column order."""
    options = CSV_OPTIONS | {"header": False, "multiLine": True, "maxColumns": 1 << 20}
    return [name or "" for name in spark.read.options(**options).csv(path).first()][1:]


def matrix_lines(spark: SparkSession, path: str, tickers: Sequence[str]) -> DataFrame:
    """``date, cells`` for each line after the header; cell 0 is the date's text."""
    cells = F.split("value", ",", -1)
    return (spark.read.text(path).where(F.col("value").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}(,|$)"))
            .select(cells.alias("cells")).where(F.size("cells") == len(tickers) + 1)
            .select(F.get("cells", F.lit(0)).cast("date").alias("date"), "cells"))


def matrix_cells(lines: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """``date, ticker, column_no, ctsr`` for every cell that isn't empty."""
    names = lines.sparkSession.createDataFrame(
        [(i, t) for i, t in enumerate(tickers, 1)], "column_no int, ticker string")
    return (lines.select("date", F.posexplode("cells").alias("column_no", "text"))
            .where("column_no > 0 AND text != ''").join(F.broadcast(names), "column_no")
            .select("date", "ticker", F.col("column_no").cast("long").alias("column_no"),
                    F.col("text").cast("double").alias("ctsr")))


def select_tickers(lines: DataFrame, tickers: Sequence[str], chosen: Sequence[str]) -> DataFrame:
    """``date`` and one column for each chosen ticker, in the order asked for.

    Only the chosen cells are taken out of a line.  Names match exactly; one that the
    matrix lacks is an error.
    """
    place = {ticker: i for i, ticker in enumerate(tickers, 1)}
    unknown = [name for name in chosen if name not in place]
    if unknown:
        raise ValueError(f"not in the return matrix: {unknown}")
    return lines.select("date", *[
        F.when(F.get("cells", F.lit(place[name])) != "", F.get("cells", F.lit(place[name])))
        .cast("double").alias(name) for name in chosen])
