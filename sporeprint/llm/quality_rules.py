"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    substring,
    transform,
    try_divide,
    when,
)

from sporeprint.llm.columns import filled_lines, let, null_to_empty, record, words
from sporeprint.llm.stop_words import ALL_STOP_WORDS
from sporeprint.operators.joins import unique_column_name


@dataclass(frozen=True)
class QualityRule:
    """A text passes if the measure ``count``, divided by the measure ``per`` if given, lies within the bounds.

    The bounds themselves pass, and so does a ratio whose divisor is 0.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken_by(self, measures: Column) -> Column:
        value = (
            measures[self.count]
            if self.per is None
            else try_divide(measures[self.count], measures[self.per])
        )
        return (value < lit(self.at_least)) | (value > lit(self.at_most))


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
)
# The bounds on word length, symbols, letterless words, bullets and ellipses are those of Rae and others (2021).
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("letterless_words", "n_letterless_words", "n_words", at_most=0.2),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=0.5),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)

_PHRASE_WORDS = 3


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the measures that the ``rules`` use, ``failed_rules`` (names, in the table's order) and ``kept``.

    The measures, each over the whole text:

    * ``n_words``, ``word_chars`` (code points in words), ``n_letterless_words``, ``n_stop_words``
    * ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``
    * ``n_repeat_words``: words inside a run of three that occurs twice or more, its first occurrence included
    * ``n_lines`` (those with a word), ``n_dup_lines`` (equal to an earlier one), ``n_bullet_lines``,
      ``n_ellipsis_lines``

    All are 0 for a null or empty text. Every row is judged alone and stays, repeated or not. Columns that have the
    name of an added one are replaced. The default stop words suit English, German, French and Spanish. No rows give
    no rows. A text is measured whole, which takes some 300 bytes a word.
    """
    known = _build_measures(stop_words)
    used = list(
        dict.fromkeys(name for rule in rules for name in (rule.count, rule.per) if name)
    )
    if not used or set(used) - known.keys():
        raise ValueError(
            f"Rules must use some of the measures {sorted(known)}, not {used}"
        )

    def measured(parts: Column) -> Column:
        return record(**{name: known[name](parts).cast("long") for name in used})

    def judged(measures: Column) -> Column:
        failed = array_compact(
            array(*(when(rule.broken_by(measures), rule.name) for rule in rules))
        )
        return record(measures=measures, failed=failed)

    parts = record(
        text=null_to_empty(text_column),
        words=words(text_column),
        lines=filled_lines(text_column),
    )
    verdict = unique_column_name(docs, "verdict")
    failed = col(verdict)["failed"]
    added = {name: col(verdict)["measures"][name] for name in used}
    added |= {"failed_rules": failed, "kept": size(failed) == 0}
    return (
        docs.withColumn(verdict, let(let(parts, measured), judged))
        .withColumns(added)
        .drop(verdict)
    )


def _build_measures(stop_words: Sequence[str]) -> dict[str, Callable[[Column], Column]]:
    """Each measure as a function of a struct of ``text``, ``words`` and ``lines``."""

    def characters(among: str) -> Callable[[Column], Column]:
        return lambda parts: length(
            array_join(regexp_extract_all(parts["text"], lit(f"{among}+"), 0), "")
        )

    def how_many(
        unit: str, condition: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda parts: size(F.filter(parts[unit], condition))

    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )
    return {
        "n_words": lambda parts: size(parts["words"]),
        "word_chars": lambda parts: length(concat_ws("", parts["words"])),
        "n_letterless_words": how_many("words", lambda word: ~word.rlike(r"\p{L}")),
        "n_stop_words": how_many("words", lambda word: word.isin(spellings)),
        "n_symbols": characters("[#*$%&|<>]"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_repeat_words": lambda parts: _count_repeated_phrase_words(parts["words"]),
        "n_lines": lambda parts: size(parts["lines"]),
        "n_dup_lines": lambda parts: size(parts["lines"])
        - size(array_distinct(parts["lines"])),
        "n_bullet_lines": how_many(
            "lines", lambda line: substring(ltrim(line), 1, 2).isin("- ", "* ", "• ")
        ),
        "n_ellipsis_lines": how_many(
            "lines", lambda line: rtrim(line).endswith("...") | line.endswith("…")
        ),
    }


def _count_repeated_phrase_words(all_words: Column) -> Column:
    """Sorting the phrases brings equal ones side by side, which keeps the cost near linear in the text's length."""
    n_phrases = size(all_words) - (_PHRASE_WORDS - 1)
    phrases = arrays_zip(
        *(F.slice(all_words, place + 1, n_phrases) for place in range(_PHRASE_WORDS))
    )
    # The hash in front only spares the sort most comparisons of words; it never decides that phrases are equal.
    placed = transform(
        phrases,
        lambda phrase, start: record(hash=F.hash(phrase), phrase=phrase, start=start),
    )

    def repeated_starts(ordered: Column) -> Column:
        def equals(entry: Column, other: Column) -> Column:
            return entry["hash"].eqNullSafe(other["hash"]) & (
                entry["phrase"] == other["phrase"]
            )

        def has_twin(entry: Column, place: Column) -> Column:
            return equals(entry, get(ordered, place - 1)) | equals(
                entry, get(ordered, place + 1)
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda at, place: least(at - get(starts, place - 1), lit(_PHRASE_WORDS)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    return when(
        n_phrases > 1, let(let(sort_array(placed), repeated_starts), covered)
    ).otherwise(0)
