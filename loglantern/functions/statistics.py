"""Column expressions for the chi-square distribution, which Spark SQL does not provide."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

STIRLING_SHIFT = 6


def log_gamma(value: Column) -> Column:
    """Approximate the log-gamma of a positive value using Stirling's series, accurate to about 1e-9."""
    z = value + STIRLING_SHIFT
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    shifted = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series
    return shifted - F.log(math.prod(value + step for step in range(STIRLING_SHIFT)))


def chi_square_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute the upper-tail probability (p-value) using the series expansion of the incomplete gamma function."""
    a, x = degrees_of_freedom / 2, statistic / 2
    # Beyond ten standard deviations, both the remaining terms and the tail probability are negligible.
    margin = 10 * F.sqrt(a) + 40
    term_indices = F.sequence(F.ceil(3 * margin), F.lit(1).cast("long"))
    series = F.aggregate(term_indices, F.lit(1.0), lambda acc, n: 1 + acc * x / (a + n))
    cdf = F.exp(a * F.log(x) - x - log_gamma(a + 1)) * series
    return (
        F.when((a == 0) | (x <= 0), 1.0)
        .when(x > a + margin, 0.0)
        .otherwise(F.greatest(1 - cdf, F.lit(0.0)))
    )
