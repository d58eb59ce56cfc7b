"""Validation predicates for float array columns, which are passed by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, size


def all_finite(column: str) -> Column:
    """Return true for a non-empty array without null, NaN or infinite elements; never null."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    return expr(f"""coalesce(
            NOT array_contains({column}, float('NaN'))
            AND array_min({column}) > float('-Infinity') AND array_max({column}) < float('Infinity'),
            false
        )""")


def is_valid_feature_vector(features: str, n_features: int) -> Column:
    """Return true for a feature vector of exactly ``n_features`` finite values; never null."""
    return all_finite(features) & (size(features) == n_features)
