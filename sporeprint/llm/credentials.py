"""Detect and redact leaked credentials, which usually have several parts: an identifier, a secret and an endpoint.

Matches of strong rules are always reported. Weak matches, such as a user name, a host or a short password, are
harmless alone and far too common to report. An interval join pairs nearby matches within the same scope of a text,
and a weak match is reported only if it has a complementary partner. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from sporeprint.llm.columns import join_by_text_digest, let, record, text_digest
from sporeprint.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_PAIR_DISTANCE = 200


@dataclass(frozen=True)
class CredentialRule:
    """A rule that selects the leftmost, non-overlapping matches of ``pattern`` in which ``confirm`` also matches.

    ``clue`` is a much cheaper prefilter pattern that occurs in every matching text, so most texts skip the full search.
    ``lead`` matches a context-only prefix that is stripped from each match. ``alone`` allows a weak rule's matches to
    be reported without a partner.
    """

    name: str
    role: str | None
    strong: bool
    pattern: str
    clue: str = ""
    confirm: str = ""
    lead: str = ""
    alone: bool = False


_ASSIGN_OPERATOR = r"""["']?\x20*[:=]\x20*"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_SECRET_KEY_PREFIX = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR}"
_SECRET_ASSIGNMENT = rf"""{_SECRET_KEY_PREFIX}["']?{_VALUE_CHAR}"""
_WHOLE_VALUE = r"""(?:"(?:[^"\\\n]++|\\.)*+|'(?:[^'\\\n]++|\\.)*+|\S++)"""
# A value of six or more characters that ``assign`` does not fully match, ignoring punctuation after an unquoted value.
_VALUE_OVERRUN_PATTERN = rf"""(?s)\A{_SECRET_KEY_PREFIX}+(?:["'](?=.{{6}}){_VALUE_CHAR}*+.|(?!["'])(?=.{{6}}){_VALUE_CHAR}*+[,;)\]}}"']*+.)"""
_URL_USER = r"://[^\s:/]*+:"
_URL_LOGIN = r"[^\s/]+(?=@)"
_PASSWORD_NAMES = "passphrase|password|passwd|pass|pwd|secret|(?:access|secret)_?key"
_MIXED_CASE_AND_DIGIT = r"\A(?=.*[a-z])(?=.*[A-Z]).*\d"
# A regex is fastest when its first character rarely matches, so these prefilters start mid-match and use a lookbehind.
_SECRET_WORD = "(?i)[wcsky](?<=pass|pw|sec|tok|key)"
_DIGIT_IN_LONG_RUN = r"\d[+-z]*+(?<=[+-z]{40})"
_SERVICE_URL_SCHEME = r"\b(?:amqps?|ldaps?|mongodb|mysql|postgres|postgresql|rediss?|s3|s?ftp|smtp|ssh)://"


def _setting_pattern(names: str) -> str:
    return rf"""(?<![A-Za-z])(?i:{names}){_ASSIGN_OPERATOR}(?:"[^"\n]{{3,}}|'[^'\n]{{3,}}|[^\s"',;&]{{3,}})"""


CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        True,
        rf"{_SECRET_ASSIGNMENT}+",
        _SECRET_WORD,
        confirm=rf"\A{_SECRET_ASSIGNMENT}{{6}}",
    ),
    CredentialRule("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    CredentialRule("hex", SECRET, True, r"[0-9a-f]{24,}"),
    CredentialRule(
        "whole_value",
        SECRET,
        False,
        _SECRET_KEY_PREFIX + _WHOLE_VALUE,
        _SECRET_WORD,
        confirm=_VALUE_OVERRUN_PATTERN,
        alone=True,
    ),
    CredentialRule(
        "password", SECRET, False, _setting_pattern(_PASSWORD_NAMES), _SECRET_WORD
    ),
    CredentialRule(
        "base64",
        SECRET,
        False,
        r"(?<![\w+/])[A-Za-z0-9+/]{40}(?![\w+/])",
        _DIGIT_IN_LONG_RUN,
        confirm=_MIXED_CASE_AND_DIGIT,
    ),
    CredentialRule(
        "url_password", SECRET, False, _URL_USER + _URL_LOGIN, "://", lead=_URL_USER
    ),
    CredentialRule(
        "user",
        IDENTIFIER,
        False,
        _setting_pattern("user_?name|user|uid|login|account|client_?id"),
    ),
    CredentialRule(
        "url_user", IDENTIFIER, False, rf"://[^\s:/]++(?=:{_URL_LOGIN})", lead="://"
    ),
    CredentialRule(
        "host", ENDPOINT, False, _setting_pattern("host_?name|host|server|endpoint")
    ),
    CredentialRule(
        "url_host", ENDPOINT, False, rf"://{_URL_LOGIN}@[\w.:-]+", lead=r"(?s:.*)@"
    ),
    CredentialRule(
        "service", ENDPOINT, False, rf"""{_SERVICE_URL_SCHEME}[^\s"'<>@]++(?!@)"""
    ),
)

# A scope ends at a blank line, a line of dashes or a bracketed section header.
_SCOPE_END = CredentialRule(
    "scope_end",
    None,
    False,
    r"\n[\x20\t]*+(?:-{3,}+|\[[^\[\]\n]{1,80}\])?[\x20\t\r]*+(?=\n)",
)


def find_credentials(
    docs: DataFrame,
    *,
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
    reach: int = MAX_PAIR_DISTANCE,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``findings`` column with the matches in the full text, sorted by start offset and then by rule order.

    Each finding has ``start`` and ``end`` (zero-based code points, end exclusive), ``kind``, ``role``, ``strong`` and
    ``partners``, the roles of complementary matches within ``reach`` code points in the same scope. A secret is
    complementary to an identifier or an endpoint, unless the two overlap.

    A null or empty text has no findings. All rows are preserved, including duplicates, and an existing ``findings``
    column is replaced. Empty input gives empty output. Matches and texts may have any length; a text containing a
    secret needs about twenty times its size in memory.
    """
    fields = ("start", "end", "kind", "role", "strong", "partners")
    finding = record(start=col("start"), rank=col("rank"), part=struct(*fields))
    grouped = _compute_findings(docs, text_column, rules, reach).groupBy("digest")
    findings_df = grouped.agg(sort_array(collect_list(finding))["part"].alias("value"))
    joined, findings_column = join_by_text_digest(
        docs,
        text_column,
        findings_df,
        _may_contain_credentials(col(text_column), rules),
    )
    return joined.withColumn("findings", coalesce(findings_column, array())).drop(
        findings_column
    )


def redact_credentials(
    docs: DataFrame,
    *,
    mask: str = "[REDACTED]",
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
    reach: int = MAX_PAIR_DISTANCE,
    text_column: str = "text",
) -> DataFrame:
    """Replace each match from ``find_credentials`` with ``mask``, merging overlapping or adjacent matches.

    An assigned secret is masked up to its closing quote, or otherwise up to the next whitespace. All rows are
    preserved. Other columns and texts without findings, including nulls, are unchanged. Empty input gives empty output.
    """
    preceding_window = (
        Window.partitionBy("digest")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings_df = _compute_findings(docs, text_column, rules, reach).withColumn(
        "covered", F.max("byte_end").over(preceding_window)
    )
    starts_new_span = coalesce(col("byte_start") > col("covered"), lit(True))
    gap = record(start=coalesce("covered", lit(0)), end=col("byte_start"))
    unmasked_spans = record(
        gaps=sort_array(collect_list(when(starts_new_span, gap))),
        tail=F.max("byte_end"),
    )
    text = col(text_column)
    spans_df = findings_df.groupBy("digest").agg(unmasked_spans.alias("value"))
    joined, spans_column = join_by_text_digest(
        docs, text_column, spans_df, _may_contain_credentials(text, rules)
    )

    # Slice bytes because seeking is constant time; each string slice would count code points from the start.
    def apply_mask(utf8: Column) -> Column:
        gaps = transform(
            col(spans_column)["gaps"],
            lambda g: substring(utf8, g["start"] + 1, g["end"] - g["start"]),
        )
        segments = array_append(
            gaps, substring(utf8, col(spans_column)["tail"] + 1, length(utf8))
        )
        return array_join(segments.cast("array<string>"), mask)

    redacted = when(isnull(spans_column), text).otherwise(
        let(text.cast("binary"), apply_mask)
    )
    return joined.withColumn(text_column, redacted).drop(spans_column)


def _compute_findings(
    docs: DataFrame, text_column: str, rules: Sequence[CredentialRule], reach: int
) -> DataFrame:
    """Return one row per reported match in each distinct text."""
    candidates = materialize(
        _extract_candidate_parts(docs.select(col(text_column).alias("text")), rules)
    )

    # Join on offset bins so that the number of pairs stays linear in the number of matches, even in a key dump.
    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / (reach + 1)), floor(end / (reach + 1))))

    left = candidates.withColumn(
        "bin", explode_bins(col("start") - reach, col("end") + reach)
    ).alias("near")
    right = candidates.withColumn("bin", explode_bins(col("start"), col("end"))).alias(
        "other"
    )
    distance = greatest(
        col("other.start") - col("near.end"), col("near.start") - col("other.end")
    )
    is_complementary = (col("near.role") == SECRET) != (col("other.role") == SECRET)
    key_conditions = [
        col(f"near.{key}") == col(f"other.{key}") for key in ("digest", "scope", "bin")
    ]
    pairs = left.join(
        right, [*key_conditions, is_complementary, distance.between(0, reach)], "left"
    )
    partners = sort_array(collect_set("other.role")).alias("partners")
    with_partners = pairs.groupBy(*(f"near.{name}" for name in candidates.columns)).agg(
        partners
    )
    needs_no_partner = col("kind").isin(
        [rule.name for rule in rules if rule.strong or rule.alone]
    )
    return with_partners.filter(needs_no_partner | (size("partners") > 0))


def _extract_candidate_parts(
    texts: DataFrame, rules: Sequence[CredentialRule]
) -> DataFrame:
    """Return each candidate match with its offsets and ``scope``. Match and gap lengths are shuffled, never text."""
    matches = concat(
        *(
            _extract_matches(rule, rank)
            for rank, rule in enumerate([*rules, _SCOPE_END])
        )
    )
    candidate_texts = texts.filter(_may_contain_credentials(col("text"), rules))
    matches_df = candidate_texts.select(
        text_digest("text").alias("digest"), matches.alias("m")
    )
    exploded = (
        matches_df.dropDuplicates(["digest"])
        .select("digest", posexplode("m"))
        .select("digest", "pos", "col.*")
    )

    cumulative_window = Window.partitionBy("digest", "rank").orderBy("pos")
    ends = {
        end: F.sum(step).over(cumulative_window).cast("int")
        for end, step in (("end", "step"), ("byte_end", "byte_step"))
    }
    starts = {
        "start": col("end") - col("length"),
        "byte_start": col("byte_end") - col("bytes"),
    }
    scope = count_if(isnull("role")).over(Window.partitionBy("digest").orderBy("start"))
    with_offsets = (
        exploded.withColumns(ends).withColumns(starts).withColumn("scope", scope)
    )
    output_columns = (
        "digest",
        "scope",
        "kind",
        "rank",
        "role",
        "strong",
        "start",
        "end",
        "byte_start",
        "byte_end",
    )
    return with_offsets.filter(col("confirmed") & isnotnull("role")).select(
        *output_columns
    )


def _may_contain_credentials(text: Column, rules: Sequence[CredentialRule]) -> Column:
    """Check whether the text has a strong match or a secret. Texts with neither never produce findings."""
    conditions_by_prefilter = defaultdict(list)
    for rule in rules:
        if rule.strong or rule.role == SECRET:
            conditions_by_prefilter[rule.clue].append(text.rlike(rule.pattern))
    return reduce(
        or_,
        (
            text.rlike(prefilter) & reduce(or_, conditions)
            for prefilter, conditions in conditions_by_prefilter.items()
        ),
        lit(False),
    )


def _extract_matches(rule: CredentialRule, rank: int) -> Column:
    """Return an array of metadata structs, one per match of ``rule``.

    Spark does not expose match offsets, so each struct records ``step``, the distance from the end of the previous
    match to the end of this one.
    """

    def describe_match(match: Column, gap: Column) -> Column:
        stripped = (
            regexp_replace(match, rf"\A(?:{rule.lead})", "") if rule.lead else match
        )
        metadata = record(
            kind=lit(rule.name),
            rank=lit(rank),
            role=lit(rule.role).cast("string"),
            strong=lit(rule.strong),
            confirmed=match.rlike(rule.confirm),
            length=length(stripped),
            bytes=octet_length(stripped),
            step=length(gap) + length(match),
            byte_step=octet_length(gap) + octet_length(match),
        )
        return when(match.isNotNull(), metadata)

    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    gaps = split("text", rule.pattern)
    return array_compact(zip_with(matches, gaps, describe_match))
