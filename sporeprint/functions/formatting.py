"""Number and time formatting for logs and run names."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    floor,
    format_string,
    lit,
    substring,
    translate,
    when,
)

# Training log line: epoch, total epochs, phase, three losses, phase, accuracy, and a learning rate note.
LOG_LINE_FORMAT = (
    " >> [Epoch %s/%s]   %s Loss: %s  Species Loss: %s  Genus Loss: %s  %s Acc: %s  %s"
)


def format_four_decimals(value: Column) -> Column:
    """Format with exactly four decimals, rounding half to even; null and NaN become 'nan'."""
    return _format_float(value, ".4f")


def format_shortest_float(value: Column) -> Column:
    """Format a double as its shortest round-trip string: '0.00025', or '5e-05' for values below 0.0001."""
    return _format_float(value, "")


def format_run_timestamp(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as ``yyyyMMdd_HHmmss``, regardless of the session time zone."""
    return translate(substring(timestamp.cast("string"), 1, 19), " -:", "_")


def format_minutes_seconds(seconds: Column) -> Column:
    """Format a duration as '125m 7s'; null stays null."""
    return concat(floor(seconds / 60), lit("m "), seconds % 60, lit("s"))


def format_clock_time(seconds: Column) -> Column:
    """Format a duration as '02:05:07', with hours modulo 24; null stays null."""
    parts = floor(seconds / 3600) % 24, floor(seconds / 60) % 60, seconds % 60
    return when(seconds.isNotNull(), format_string("%02d:%02d:%02d", *parts))


def _format_float(value: Column, spec: str) -> Column:
    """Format floats in Python, since the JVM misrounds some values (0.00005) and may print an extra digit."""

    def format_batch(values: pa.Array) -> pa.Array:
        encoded = values.fill_null(float("nan")).dictionary_encode()
        formatted = [format(number, spec) for number in encoded.dictionary.to_pylist()]
        return pa.array(formatted, pa.string()).take(encoded.indices)

    return arrow_udf(format_batch, "string")(value.cast("double"))
