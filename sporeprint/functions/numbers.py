"""Strict numeric parsing. Plain casts are either too lenient (accept '1d', 'Infinity') or too strict (reject '2024.0')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    rtrim,
    when,
)

_NUMBER_PATTERN = r"^ *[+-]?(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *\z"
_UNSIGNED_INTEGER_PATTERN = r"^[0-9]{1,18}\z"


def parse_unsigned_integer(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint; null for any other string."""
    return when(text.rlike(_UNSIGNED_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_finite_number(text: Column) -> Column:
    """Parse a decimal number with optional sign, point and exponent as a double; null if invalid or on overflow."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_whole_number(text: Column, dtype: str) -> Column:
    """Parse an exact integer such as '07', '2024.0' or '2e3' as ``dtype``; null if invalid or out of range."""
    integer_part, fraction_part, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(rtrim(concat(integer_part, fraction_part), lit("0")))
    decimal_point_pos = length(integer_part) + coalesce(
        exponent.try_cast("double"), lit(0)
    )
    return (
        when(text.rlike(_UNSIGNED_INTEGER_PATTERN), text.try_cast(dtype))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(last_nonzero_pos == 0, lit(0).cast(dtype))
        .when(
            last_nonzero_pos <= decimal_point_pos,
            text.try_cast("decimal(38,0)").try_cast(dtype),
        )
    )
