"""Strict JSON parsing that accepts exactly one complete, standards-compliant value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    from_json,
    lit,
    map_entries,
    md5,
    schema_of_variant,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def null_if_invalid_json(text: Column) -> Column:
    """Return the text if it is exactly one JSON value, else null.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed as the first of
    two array elements; the second is its own checksum, a sentinel that the input cannot forge.
    """
    checksum = md5(text)
    wrapped = concat(lit("["), text, lit(',"'), checksum, lit('"]'))
    elements = from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return when(F.slice(elements, 2, 2) == array(checksum), text)


def parse_object_members(text: Column, value_type: str = "string") -> Column:
    """Parse a JSON object into ``key``/``value`` structs in source order, keeping duplicate keys; null otherwise."""
    members = map_entries(
        from_json(
            null_if_invalid_json(text),
            f"map<string,{value_type}>",
            _STRICT_JSON_OPTIONS,
        )
    )
    return when(text.rlike(r"^\s*\{"), members)


def parse_array_elements(text: Column) -> Column:
    """Parse a JSON array into its elements, each as JSON text; null for anything but an array."""
    return when(
        text.rlike(r"^\s*\["),
        from_json(null_if_invalid_json(text), "array<string>", _STRICT_JSON_OPTIONS),
    )


def parse_label_map(text: Column) -> Column:
    """Parse a JSON label map into ``idx``/``name`` structs; ``idx`` is null unless the value is an integer."""

    def to_label_entry(member: Column) -> Column:
        idx = when(
            schema_of_variant(member["value"]) == "BIGINT",
            member["value"].try_cast("int"),
        )
        return struct(idx.alias("idx"), member["key"].alias("name"))

    return transform(parse_object_members(text, "variant"), to_label_entry)


def class_labels(text: Column) -> Column:
    """Return a label map's names in index order; null unless the names are unique and indexed 0 to n-1."""

    def get_names_if_valid(entries: Column) -> Column:
        n_classes = size(entries)
        is_contiguous = entries["idx"] == sequence(lit(0), n_classes - 1)
        has_unique_names = size(array_distinct(entries["name"])) == n_classes
        return when((n_classes > 0) & is_contiguous & has_unique_names, entries["name"])

    # Wrap the map in a single-element array so it is parsed only once, however often the validation references it.
    return transform(array(sort_array(parse_label_map(text))), get_names_if_valid)[0]
