"""Column expressions and joins shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    trim,
    unhex,
)

from sporeprint.operators.joins import (
    salted_hot_key_join,
    is_broadcastable,
    unique_column_name,
)
from sporeprint.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A broadcast hash table takes several times the size of its rows, and shares executor memory with batches of full texts.
BROADCAST_BYTES = 16 << 20

_MAX_REPEAT_ARRAY_SIZE = 1 << 16


def null_to_empty(text: str | Column) -> Column:
    return coalesce(text, lit(""))


def words(text: str | Column) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: str | Column) -> Column:
    return size(words(text)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after its first ``count`` words. Returns null if ``count`` is null."""
    pattern = concat(
        lit(rf"\A(?:[\x20\x09-\x0D]*+{WORD_PATTERN}+){{"),
        count.cast("string"),
        lit("}+"),
    )
    return regexp_substr(text, pattern)


def normalise_whitespace(text: str | Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(
        regexp_replace(null_to_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def filled_lines(text: str | Column) -> Column:
    """Return the non-blank lines, unmodified."""
    return F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def ascii_lower(text: str | Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: str | Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 as a join key, so ids may be null, duplicated or of any type.

    The column is declared non-nullable; otherwise a join would compute it a second time for a null check.
    """
    return coalesce(unhex(substring(sha2(null_to_empty(text), 256), 1, 32)), lit(b""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def record(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times and drop that column. Exploding in two stages keeps the arrays small."""
    count = col(count_column)
    full_blocks = array_repeat(
        lit(_MAX_REPEAT_ARRAY_SIZE), floor(count / _MAX_REPEAT_ARRAY_SIZE).cast("int")
    )
    blocks = df.withColumn(
        count_column,
        explode(
            array_append(full_blocks, (count % _MAX_REPEAT_ARRAY_SIZE).cast("int"))
        ),
    )
    return blocks.withColumn(count_column, explode(array_repeat(lit(0), count))).drop(
        count_column
    )


def join_by_text_digest(
    docs: DataFrame,
    text: str,
    values_by_digest: DataFrame,
    may_match: Column | None = None,
) -> tuple[DataFrame, str]:
    """Left join the ``value`` column of ``values_by_digest`` to ``docs`` on the ``digest`` of each text.

    Returns the joined DataFrame and the name of the new column. ``values_by_digest`` is broadcast if its measured size
    is small enough; otherwise the documents are shuffled, and heavily duplicated texts are salted to avoid skew.
    ``may_match`` is a predicate that must hold for every row with a match; all other rows bypass that shuffle.
    """
    key_column = unique_column_name(docs, "digest")
    value_column = unique_column_name(docs, "value")
    lookup = materialize(
        values_by_digest.select(
            col("digest").alias(key_column), col("value").alias(value_column)
        )
    )
    keyed = docs.withColumn(key_column, text_digest(text))
    if is_broadcastable(lookup, BROADCAST_BYTES):
        return (
            keyed.join(broadcast(lookup), key_column, "left").drop(key_column),
            value_column,
        )
    needs_join = lit(True) if may_match is None else coalesce(may_match, lit(False))
    joined = salted_hot_key_join(
        keyed.filter(needs_join), lookup, key_column, "left"
    ).drop(key_column)
    return (
        joined.union(docs.filter(~needs_join).withColumn(value_column, lit(None))),
        value_column,
    )
