"""Exact per-key sequence neighbours and positions that hold up under key skew.

``lag``/``lead``/``row_number`` over ``Window.partitionBy(key)`` put all rows of
one key into one task; when one ticker carries a large share of all ticks
that task holds that share of the data.  Here each key's sequence is cut
into blocks of the ordering value (ranges of message offsets between quantiles),
and windows run per (key, block).  Only rows near a block's edge have neighbours in
other blocks:

* the first and last rows of every block, as many as there are neighbours to add, go
  through a window per key instead, which sees across the edges;
* per-block row counts, summed in block order, give each block the number of
  earlier rows of its key.

Both are a few rows per (key, block), so they stay small however skewed the keys are.
The rows near an edge and the others come from the same shuffle, so the input is read and
sent once.  The result equals the plain per-key window, whatever the block size; the
block size only changes the work per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Target number of rows per block, over all keys; a key with a third of all
# rows then has about a third of this many rows per task.
DEFAULT_ROWS_PER_BLOCK = 1 << 21

_BLOCK = "_seq_block"
_RN = "_seq_rn"
_AFTER = "_seq_after"


def offset_blocks(df: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                  rows: int | None = None) -> Column:
    """A block number that rises with an ordering column, with about ``rows_per_block`` rows each.

    Blocks end at quantiles of the column, so they hold about as many rows however the
    values lie: offsets that carry a partition in their high bits leave wide gaps.
    A row's block is found by binary search among the ends.  ``rows`` is about the number of
    rows; without it they are counted.
    """
    if rows is None:
        rows = df.agg(F.count(order_col)).first()[0]
    blocks = math.ceil(rows / rows_per_block)
    if blocks < 2:
        return F.lit(0).cast("bigint")
    shares = [i / blocks for i in range(1, blocks)]
    found = df.agg(F.percentile_approx(order_col, shares, 10 * blocks)).first()[0]
    ends, steps = sorted(set(found)), []
    while 1 << len(steps) <= len(ends):
        steps.insert(0, 1 << len(steps))

    def search(passed: Column, step: Column) -> Column:
        end = F.get(F.lit(ends), passed + step - 1)
        return F.when(end < F.col(order_col), passed + step).otherwise(passed)

    return F.aggregate(F.lit(steps), F.lit(0), search).cast("bigint")


def lag_name(value: str, j: int) -> str:
    return f"{value}_lag{j}"


def lead_name(value: str, j: int) -> str:
    return f"{value}_lead{j}"


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], lags: int = 0, leads: int = 0,
                   position: str | None = None, block: Column | None = None,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                   rows: int | None = None) -> DataFrame:
    """Add the values of the ``lags`` previous and ``leads`` next rows of each key.

    Rows are ordered by ``order`` within ``keys`` (the order must be total).
    For every column ``v`` in ``values`` and ``j`` in 1..lags it adds
    ``v_lag<j>`` (NULL before the key's first row), and for ``j`` in
    1..leads ``v_lead<j>``.  With ``position``, it also adds that column: the
    1-based row number within the key.  ``block`` must not decrease along the
    order; by default it is computed from the first ``order`` column with
    :func:`offset_blocks`.  ``rows`` is about the number of rows; without it they are counted.
    """
    keys, order, values = list(keys), list(order), list(values)
    one_block = False
    if block is None:
        if rows is None:
            rows = df.agg(F.count(order[0])).first()[0]
        one_block = rows <= rows_per_block
        block = offset_blocks(df, order[0], rows_per_block, rows)
    data = df.withColumn(_BLOCK, block)
    part = keys + [_BLOCK]
    w, across = (Window.partitionBy(*by).orderBy(*order) for by in (part, keys))

    def near(window: WindowSpec) -> list[Column]:
        return [*[F.lag(v, j).over(window).alias(lag_name(v, j))
                  for v in values for j in range(1, lags + 1)],
                *[F.lead(v, j).over(window).alias(lead_name(v, j))
                  for v in values for j in range(1, leads + 1)]]

    result = data.withColumn(_RN, F.row_number().over(w))
    reach = lags + leads
    if one_block or not reach:
        result = result.select("*", *near(w))
    else:
        placed = result.withColumn(_AFTER, F.count(F.lit(1)).over(w.rowsBetween(1, reach)))
        at_edge = (F.col(_RN) <= lags) | (F.col(_AFTER) < leads)
        # The rows at an edge, with all that they have as neighbours.
        around = placed.where((F.col(_RN) <= reach) | (F.col(_AFTER) < reach))
        result = (placed.select("*", *near(w)).where(~at_edge)
                  .union(around.select("*", *near(across)).where(at_edge)))
    out = [*df.columns, *[lag_name(v, j) for v in values for j in range(1, lags + 1)],
           *[lead_name(v, j) for v in values for j in range(1, leads + 1)]]
    if position:
        counts = data.groupBy(*part).agg(F.count(F.lit(1)).alias("_seq_rows"))
        wc = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(_BLOCK) \
            .rowsBetween(Window.unboundedPreceding, -1)
        earlier = counts.select(*part, F.coalesce(F.sum("_seq_rows").over(wc), F.lit(0))
                                .alias("_seq_before"))
        result = result.join(earlier, part, "left")
        out.append((F.col("_seq_before") + F.col(_RN)).cast("bigint").alias(position))
    return result.select(*out)


def with_position(df: DataFrame, order: Sequence[str], position: str = "position",
                  keys: Sequence[str] = (), block: Column | None = None,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add the 1-based row number by ``order`` (within ``keys``) without one big task.

    A global ``row_number()`` needs all rows in one partition; here each block
    is numbered on its own and shifted by the row count of the earlier blocks.
    """
    return with_neighbors(df, keys, order, [], position=position, block=block,
                          rows_per_block=rows_per_block)
