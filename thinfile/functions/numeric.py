"""Numeric expressions whose results do not depend on floating-point summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PAISE_PER_RUPEE = 100

# Tolerances for floating-point error that leaves a value just below a rounding tie.
# The absolute tolerance is in units of the last retained decimal place.
_ABSOLUTE_TOLERANCE = 5e-9
_RELATIVE_TOLERANCE = 1e-15


def round_half_up(value: Column, places: int = 0) -> Column:
    """Round `value` half up, allowing for floating-point error so that 900 * 0.565 gives 509 rather than 508.

    Ties round away from zero. Unlike `round`, this uses plain arithmetic and avoids allocating a BigDecimal per row.
    """
    scale = 10.0**places
    adjusted = (
        value * (scale * (1 + _RELATIVE_TOLERANCE))
        + F.signum(value) * _ABSOLUTE_TOLERANCE
    )
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(adjusted) / scale + 0.0


def round_to_int(value: Column) -> Column:
    """Round `value` with `round_half_up` and cast it to an integer."""
    return round_half_up(value).cast("int")


def paise(rupees: Column) -> Column:
    """Convert rupees to paise. Whole-paise amounts become integer-valued doubles, which sum exactly."""
    scaled = rupees * PAISE_PER_RUPEE
    rounded = F.rint(scaled)
    return F.when(rounded / PAISE_PER_RUPEE == rupees, rounded).otherwise(scaled)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def count_true(flag: Column | str) -> Column:
    """Count the true values in a group. Unlike `count_if`, this returns null if there are no non-null values."""
    return F.sum((F.col(flag) if isinstance(flag, str) else flag).cast("int"))


def stability_score(stddev: Column, mean: Column, min_mean: float = 1) -> Column:
    """Return 1 minus the coefficient of variation, floored at 0. The mean is floored at `min_mean`.

    A single observation has a null standard deviation and gives no evidence of stability, so it scores 0.
    """
    return 1 - F.least(stddev / F.greatest(mean, F.lit(min_mean)), F.lit(1.0))


def stability_score_agg(column: Column | str, min_mean: float = 1) -> Column:
    """Aggregate a column's non-null values into a `stability_score`."""
    return stability_score(F.stddev_samp(column), F.avg(column), min_mean)
