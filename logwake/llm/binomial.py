"""The binomial distribution as Spark expressions, exact up to floating-point rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_LARGEST_FACTORIAL = 20
_BISECTIONS = 40


def binomial_cdf(k: Column, n: Column, p: Column) -> Column:
    """Return the probability of at most ``k`` successes in ``n`` trials, for ``0 < p < 1`` and ``k <= n * p``.

    The sum is truncated to about ``9 * sqrt(k)`` terms from ``k`` down; the remainder is below the rounding error.
    """
    log_choose = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = F.exp(log_choose + k * F.log(p) + (n - k) * F.log1p(-p))
    start = F.greatest(F.lit(0), k - F.ceil(9 * F.sqrt(k)) - 1)
    # Apply Horner's rule to the ratios of consecutive terms.
    cdf_to_pmf_ratio = F.aggregate(
        F.sequence(start, k),
        F.lit(0.0),
        lambda acc, j: 1 + acc * j * (1 - p) / ((n - j + 1) * p),
    )
    return pmf_at_k * cdf_to_pmf_ratio


def is_rate_below(k: Column, n: Column, rate: float, alpha: float) -> Column:
    """Test whether ``k`` out of ``n`` implies a true rate below ``rate`` (exact one-sided test at level ``alpha``)."""
    return F.when(k < n * rate, binomial_cdf(k, n, F.lit(rate)) <= alpha).otherwise(
        False
    )


def clopper_pearson_upper_bound(k: Column, n: Column, alpha: float) -> Column:
    """Return the Clopper-Pearson upper bound: the lowest rate that ``is_rate_below`` accepts, for ``alpha < 0.5``."""

    def bisect(interval: Column, _: Column) -> Column:
        low, high = interval[0], interval[1]
        middle = (low + high) / 2
        return F.when(
            binomial_cdf(k, n, middle) <= alpha, F.array(low, middle)
        ).otherwise(F.array(middle, high))

    interval = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTIONS)),
        F.array(F.try_divide(k, n), F.lit(1.0)),
        bisect,
    )
    return F.when(k < n, interval[1]).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Compute ``log(n!)`` by lookup if ``n!`` fits in 64 bits, else by Stirling's series (accurate to 12 decimals)."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = (
        (x + 0.5) * F.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
        + 1 / (1260 * x**5)
    )
    return F.when(
        n <= _LARGEST_FACTORIAL, F.log(F.factorial(n.try_cast("int")))
    ).otherwise(series)
