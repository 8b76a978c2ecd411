"""Exact arithmetic on monetary amounts, stored as signed 64-bit integer currency units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NATIVE_TOTAL_TYPE = "decimal(38,0)"
CONVERTED_TOTAL_TYPE = "decimal(38,3)"


def to_decimal(col_name: str) -> Column:
    """Cast a bigint column to decimal so it can be summed or negated without overflow."""
    return F.col(col_name).cast("decimal(19,0)")


def total(amount: Column) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(NATIVE_TOTAL_TYPE)


def convert_amount(amount: Column, rate: Column) -> Column:
    """Multiply an amount by an exchange rate, keeping three decimal places."""
    return (amount * rate).cast(CONVERTED_TOTAL_TYPE)


def round_to_decimal(value: Column, decimal_type: str) -> Column:
    """Cast a non-null value to a decimal type, rounding half away from zero.

    Overflow fails the job, whether or not the session is in ANSI mode.
    """
    error_message = F.concat_ws(
        " ", value.cast("string"), F.lit(f"does not fit {decimal_type}")
    )
    return F.coalesce(value.try_cast(decimal_type), F.raise_error(error_message))


def rounded_ratio(
    numerator_col: str, denominator_col: str, decimal_type: str
) -> Column:
    """Return the ratio of two counts, using decimal division so that 201 / 200 rounds to 1.01."""
    return round_to_decimal(
        to_decimal(numerator_col) / to_decimal(denominator_col), decimal_type
    )


def log_magnitude(amount_col: str) -> Column:
    """Return ln(1 + |amount|) for comparing payment sizes on a log scale."""
    return F.log1p(F.abs(F.col(amount_col).cast("double")))
