"""Handling of missing-value markers in exported data.

The predicates are built as SQL strings: with Column objects, 18 columns times 19 markers would cost
hundreds of JVM calls for every plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# The strings that pandas reads as missing by default. Note that "NA" is also Namibia's country code.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(column: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers in a string column with null."""
    return expr(f"CASE WHEN {_is_present_sql(column, markers)} THEN `{column}` END")


def all_present(
    df: DataFrame, columns: Sequence[str], markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Return true where none of ``columns`` is null or a marker; never null, and pushed down to Parquet scans."""
    dtypes = dict(df.dtypes)
    return expr(
        " AND ".join(
            _is_present_sql(name, markers if dtypes[name] == "string" else ())
            for name in columns
        )
    )


def _is_present_sql(column: str, markers: Sequence[str]) -> str:
    if not markers:
        return f"`{column}` IS NOT NULL"
    literals = (
        "'" + marker.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for marker in markers
    )
    return f"`{column}` IS NOT NULL AND `{column}` NOT IN ({', '.join(literals)})"
