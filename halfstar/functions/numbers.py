"""Numeric expressions and aggregates: error metrics, dispersion, rounding and seeded hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerances for floating-point error in sums that should be zero, before and after taking a square root.
EPSILON = 1e-9
SQRT_EPSILON = 1e-7


def double_sql(value: float | None) -> str:
    """Return a SQL DOUBLE literal. A bare ``4.5`` would be parsed as a DECIMAL."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def rmse_sql(prediction: str, condition: str = "true") -> str:
    """Return a SQL aggregate for the root mean squared error against ``rating`` over rows matching ``condition``.

    The result is null if no rows match or any matching row has a null prediction: a plain average would skip that
    row and make the model look better than it is. Null predictions become NaN, which propagates through the sum.
    """
    error = f"(rating - ({prediction}))"
    sum_of_squares = (
        f"sum(IF({condition}, coalesce(pow({error}, 2), CAST('NaN' AS DOUBLE)), NULL))"
    )
    return f"nanvl(sqrt(try_divide({sum_of_squares}, count_if({condition}))), NULL)"


def rmse(prediction: str = "prediction") -> Column:
    """Return :func:`rmse_sql` as a Column."""
    return F.expr(rmse_sql(prediction))


def standard_error(value: str) -> Column:
    """Return an aggregate for the standard error of the mean, which is null for fewer than two values."""
    return F.expr(f"try_divide(stddev_samp({value}), sqrt(count({value})))")


def snap_to_zero(value: str, tolerance: float = EPSILON) -> Column:
    """Replace values within ``tolerance`` of zero with zero, to remove floating-point summation error."""
    return F.expr(f"IF(abs({value}) < {double_sql(tolerance)}, 0D, {value})")


def quantize_score(value: str) -> Column:
    """Scale a score by 1e9 and round it to an integer, so summation order cannot break ties between equal scores."""
    return F.expr(f"floor(({value}) * 1e9 + 0.5D)")


def power_of_two_floor(count: str) -> Column:
    """Return the largest power of two less than or equal to a positive count."""
    return F.expr(f"shiftleft(1L, length(bin({count})) - 1)")


def seeded_md5_sql(seed: int, key: str = "rating_id") -> str:
    """Return SQL for the hex MD5 of ``seed:key``, a pseudorandom sort key unaffected by partitioning or retries."""
    return f"md5(concat('{int(seed)}:', {key}))"


def seeded_hash(seed: int, key: str = "rating_id", digits: int = 8) -> Column:
    """Return the leading hex digits of :func:`seeded_md5_sql` as a BIGINT."""
    return F.expr(
        f"CAST(conv(left({seeded_md5_sql(seed, key)}, {digits}), 16, 10) AS BIGINT)"
    )
