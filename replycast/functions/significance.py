"""Column expressions that compute p-values for the drift tests."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-9


def kolmogorov_p_value(statistic: Column, n: Column, m: Column) -> Column:
    """Compute the asymptotic p-value of a two-sample Kolmogorov-Smirnov statistic for sample sizes n and m."""
    x_squared = statistic * statistic * F.try_divide(n.cast("double") * m, n + m)
    series = F.aggregate(
        _descending_sequence(F.lit(30)),
        F.lit(0.0),
        lambda acc, k: F.exp(-2.0 * k * k * x_squared) - acc,
    )
    # Below x = 0.2 the p-value is 1 to 12 digits; above it, 30 terms are enough for double precision.
    return _clamp_p_value(F.when(x_squared < 0.04, 1.0).otherwise(2 * series))


def chi_squared_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute the chi-squared upper-tail probability, returning 1 for zero degrees of freedom.

    Evaluates the regularised incomplete gamma function with a power series for ``x < a + 1`` and a continued
    fraction otherwise. Both are accumulated from the last term to the first.
    """
    a, x = degrees_of_freedom / 2, statistic / 2
    term_indices = _descending_sequence((100 + 10 * F.sqrt(a)).cast("int"))
    prefactor = F.exp(a * F.log(x) - x - _log_gamma(a))
    series = F.aggregate(term_indices, F.lit(1.0), lambda acc, i: 1 + acc * x / (a + i))
    continued_fraction = F.aggregate(
        term_indices, F.lit(0.0), lambda acc, i: i * (a - i) / (x + 2 * i + 1 - a + acc)
    )
    return _clamp_p_value(
        F.when(statistic.isNull(), None)
        .when((degrees_of_freedom < 1) | (statistic <= 0), 1.0)
        .when(x < a + 1, 1 - prefactor * series / a)
        .otherwise(prefactor / (x + 1 - a + continued_fraction))
    )


def _log_gamma(a: Column) -> Column:
    """Approximate log-gamma with Stirling's series at ``a + 20``, then apply the recurrence down to ``a``."""
    z = a + 20
    correction = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    stirling = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + correction
    return F.aggregate(
        _descending_sequence(F.lit(20)), stirling, lambda acc, i: acc - F.log(a + i - 1)
    )


def _descending_sequence(start: Column) -> Column:
    return F.sequence(start, F.lit(1), F.lit(-1))


def _clamp_p_value(p_value: Column) -> Column:
    return F.when(
        p_value.isNotNull(),
        F.least(F.greatest(p_value, F.lit(MIN_P_VALUE)), F.lit(1.0)),
    )
