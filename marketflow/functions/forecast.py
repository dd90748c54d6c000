"""Next-price extrapolation from a ticker's last ``n`` prices.

The forecast is the value at x = n of the degree n-1 polynomial through the
last n prices placed at x = 0..n-1, oldest first.  The n-th finite difference
of such a polynomial is zero, which gives a closed form with no solver:

    forecast = sum over j = 0..n-1 of (-1)**j * C(n, j+1) * p[j]

where p[0] is the newest price and p[j] the price j ticks earlier; for n = 3
that is 3*p[0] - 3*p[1] + p[2].
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F


def extrapolation_weights(n: int) -> list[int]:
    """Weights of p[0] (newest) .. p[n-1] (oldest) in the forecast."""
    if n < 2:
        raise ValueError("the count window needs at least 2 prices")
    return [(-1) ** j * comb(n, j + 1) for j in range(n)]


def _weighted_sum(prices_newest_first: list[Column]) -> Column:
    weights = extrapolation_weights(len(prices_newest_first))
    total = F.lit(float(weights[0])) * prices_newest_first[0]
    for weight, price in zip(weights[1:], prices_newest_first[1:]):
        term = F.lit(float(abs(weight))) * price
        total = total + term if weight > 0 else total - term
    return total


def next_price_from_lags(prices_newest_first: list[Column]) -> Column:
    """The forecast from columns holding p[0] (this tick) .. p[n-1]."""
    return _weighted_sum(prices_newest_first)


def next_price_from_window(prices: Column | str, n: int) -> Column:
    """The forecast from an array of the last ``n`` prices, oldest first."""
    arr = F.col(prices) if isinstance(prices, str) else prices
    newest_first = [F.element_at(arr, n - j) for j in range(n)]
    return _weighted_sum(newest_first)


def linear_next_price(prices_newest_first: list[Column]) -> Column:
    """The value at x = n of the least-squares line through the same n prices."""
    n = len(prices_newest_first)
    total = sum((F.lit(float(6 * (n - 1 - j) - 2 * (n - 1))) * p
                 for j, p in enumerate(prices_newest_first)), F.lit(0.0))
    return total / F.lit(float(n * (n - 1)))
