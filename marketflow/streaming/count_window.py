"""Count windows over a tick stream: each batch goes on where the last one ended.

All that a batch needs from before are the last ``n - 1`` ticks of each ticker, the *edge*.
They are put in front of the batch's ticks, and the windows run over both with the
skew-safe sequence operator, which cuts every ticker into blocks of offsets.  So a
ticker with a third of all messages is spread over many tasks, and the result
holds the next edge as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.sequences import (DEFAULT_ROWS_PER_BLOCK, lag_name, lead_name,
                                            with_neighbors)

TICK_COLUMNS = ["msg_offset", "ts", "ticker", "price"]


def last_n_prices(ticks: DataFrame, edge: DataFrame, n: int = 3,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                  count: int | None = None) -> DataFrame:
    """``msg_offset, ts, ticker, price, prices, edge`` for a batch of ticks and the edge before it.

    ``prices`` are the last ``n`` prices up to the tick, oldest first; NULL before a ticker's
    n-th tick and for rows of the old edge.  Those stay while ``edge`` marks them as
    among their ticker's last ``n - 1``.  A ticker's ticks must come in rising offset order
    from batch to batch; one that doesn't is an error, not a wrong window.
    ``count`` is about the number of ticks, if it is known.
    """
    if n < 2:
        raise ValueError("the count window needs at least 2 prices")
    rows = (ticks.select(*TICK_COLUMNS, F.lit(True).alias("_new"))
            .union(edge.select(*TICK_COLUMNS, F.lit(False))))
    near = with_neighbors(rows, ["ticker"], ["msg_offset"], ["price", "_new"], lags=n - 1,
                          leads=n - 1, rows_per_block=rows_per_block, rows=count)
    oldest = F.col(lag_name("price", n - 1))
    window = F.array(*[F.col(lag_name("price", j)) for j in range(n - 1, 0, -1)], F.col("price"))
    late = F.raise_error(F.concat(F.lit("offset below one already consumed, ticker "), "ticker"))
    is_last = F.col(lead_name("price", n - 1)).isNull()
    return (near.select(
        *TICK_COLUMNS, F.when(F.col("_new") & oldest.isNotNull(), window).alias("prices"),
        F.when(~F.col("_new") & F.col(lag_name("_new", 1)), late).otherwise(is_last).alias("edge"),
        "_new").where("_new OR edge").drop("_new"))
