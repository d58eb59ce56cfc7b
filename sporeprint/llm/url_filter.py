"""URL filtering with allowlists and blocklists of any size.

Each rule is compiled to a regular expression and indexed by one of the literal tokens that every match must contain:
the one that is least frequent in the input URLs. URLs are joined to rules on their tokens, so only those candidate
rules have their regular expressions evaluated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from sporeprint.llm.columns import (
    BROADCAST_BYTES,
    ascii_lower,
    null_to_empty,
    record,
    replicate_rows,
)
from sporeprint.operators.joins import (
    salted_hot_key_join,
    is_broadcastable,
    apply_bloom_filter,
    adaptive_skew_join,
)
from sporeprint.workspace import create_local_df, materialize

# Keywords that indicate gambling, adult, drug-selling, advertising and link-farm sites.
UNWANTED_WORDS = (
    "adult",
    "ads",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
UNWANTED_PATTERNS = tuple(("block", f"^{word}^") for word in UNWANTED_WORDS)

# Added to every URL's tokens; serves as the fallback join key for rules without a literal token.
_ANY_TOKEN = ""
_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_ANY_SUBDOMAIN = r"(?:[^/?#]*?\.)??"


def build_rule_table(
    spark: SparkSession,
    sites: Iterable[tuple[str, str, str]] = (),
    patterns: Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """Build the rules for ``classify_urls`` from ``(action, host, path)`` and ``(action, pattern)`` tuples."""
    rows = [(*site, None) for site in sites] + [
        (action, None, None, pattern) for action, pattern in patterns
    ]
    return create_local_df(
        spark, rows, "action string, host string, path string, pattern string"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, best matching site ``rule`` and ``pattern``, and ``verdict``.

    ``rules`` has the schema of ``build_rule_table``. Rows whose action is not ``allow`` or ``block`` are ignored.

    A site rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest match
    wins, and ``block`` wins between site rules that differ only in their action. If no site rule matches, patterns
    apply, with any ``allow`` overriding every ``block``. If nothing matches, the verdict is ``default``.

    Patterns are matched case-insensitively anywhere after ``://``. ``*`` is a wildcard and ``^`` matches a word
    separator or either end of the text. A leading ``||`` anchors the pattern to the start of the host or a subdomain,
    and a trailing ``|`` anchors it to the end of the URL.

    A URL that is null or lacks ``://`` has an empty host and path. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns of ``pages`` are not read, and empty input gives empty output.
    URLs may be of any length; each candidate rule takes about one scan of the URL.
    """
    host, path, query_and_fragment = (
        regexp_extract(null_to_empty(url_column), _URL_PARTS, group)
        for group in (1, 2, 3)
    )
    urls_df = pages.select(
        col(id_column).alias("id"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
        query_and_fragment.alias("rest"),
    )
    schemeless_url = concat("host", "path", "rest")
    tokens = array_union(
        split(ascii_lower(schemeless_url), "[^a-z0-9]+"), array(lit(_ANY_TOKEN))
    )
    url_tokens = urls_df.withColumn("token", explode(tokens))

    index = materialize(index_rules(compile_rules(rules), url_tokens.select("token")))
    matches_df = join_candidate_rules(url_tokens, index).filter(
        regexp_like(schemeless_url, "regex")
    )

    def best_match(column_name: str, precedence: Column) -> Column:
        candidate = record(
            precedence=precedence,
            length=length(column_name),
            action=col("action"),
            name=col(column_name),
        )
        return F.max(when(isnotnull(column_name), candidate)).alias(column_name)

    # The union adds one null-token row per page, which preserves unmatched pages and lets duplicates be counted.
    is_page_row = isnull("token")
    best_matches_df = (
        matches_df.unionByName(urls_df, allowMissingColumns=True)
        .groupBy("id", "host", "path", "rest")
        .agg(
            best_match("rule", lit(True)),
            best_match("pattern", col("action") == "allow"),
            count_if(is_page_row).alias("copies"),
        )
    )
    return replicate_rows(best_matches_df, "copies").select(
        col("id").alias(id_column),
        "host",
        "path",
        col("rule.name").alias("rule"),
        col("pattern.name").alias("pattern"),
        coalesce("rule.action", "pattern.action", lit(default)).alias("verdict"),
    )


def compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to its ``action``, name (``rule`` or ``pattern``), ``regex`` and required ``tokens``."""
    rules = rules.filter(col("action").isin("allow", "block"))
    site = concat(ascii_lower("host"), null_to_empty("path"))
    site_regex = concat(
        lit(rf"\A{_ANY_SUBDOMAIN}"),
        _escape_regex(ascii_lower("host")),
        lit(r"(?![^/?#])"),
        _escape_regex(null_to_empty("path")),
    )
    # A rule can never match if its host contains a slash, or its host or path contains a query or fragment.
    is_valid_site = ~col("host").rlike("[/?#]") & ~null_to_empty("path").rlike("[?#]")
    sites = rules.filter(is_valid_site).select(
        "action",
        site.alias("rule"),
        site_regex.alias("regex"),
        _extract_complete_tokens(concat(lit("||"), site)),
    )
    patterns = rules.filter(col("pattern") != "").select(
        "action",
        "pattern",
        _pattern_to_regex(col("pattern")).alias("regex"),
        _extract_complete_tokens(col("pattern")),
    )
    return sites.unionByName(patterns, allowMissingColumns=True)


def index_rules(compiled_rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one row per rule, keyed by its least frequent ``token`` in ``url_tokens``; ties go to the longest."""
    rule_tokens = compiled_rules.withColumn("token", explode_outer("tokens")).fillna(
        {"token": _ANY_TOKEN}
    )
    candidate_tokens = apply_bloom_filter(url_tokens, rule_tokens, "token")
    token_counts = adaptive_skew_join(
        rule_tokens, candidate_tokens.groupBy("token").count(), ["token"], "left"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return token_counts.groupBy("action", "rule", "pattern", "regex").agg(
        min_by("token", sort_key).alias("token")
    )


def join_candidate_rules(url_tokens: DataFrame, index: DataFrame) -> DataFrame:
    """Join URL tokens to the rules indexed by those tokens.

    If the index is too large to broadcast, the tokens are pruned with a Bloom filter and hot keys are salted.
    """
    if is_broadcastable(index, BROADCAST_BYTES):
        return url_tokens.join(broadcast(index), "token")
    return salted_hot_key_join(
        apply_bloom_filter(url_tokens, index, "token"), index, "token"
    )


def _escape_regex(
    literal: Column, metacharacters: str = r"[\\.\[\]{}()+?$|*^]"
) -> Column:
    return regexp_replace(literal, metacharacters, r"\\$0")


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract tokens, skipping those next to a wildcard or unanchored end, which may be part of a longer URL token."""
    return regexp_extract_all(
        ascii_lower(pattern), lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"), 0
    ).alias("tokens")


def _pattern_to_regex(pattern: Column) -> Column:
    """Convert a pattern to a regex, with an atomic group between wildcards to prevent catastrophic backtracking."""
    body = _escape_regex(
        regexp_replace(pattern, r"\A\|\||\|\z", ""), r"[\\.\[\]{}()+?$|]"
    )
    body = replace(
        replace(body, lit("*"), lit(")(?>.*?")), lit("^"), lit(r"(?:\A|\z|[^a-z0-9])")
    )
    prefix = when(pattern.startswith("||"), _ANY_SUBDOMAIN).otherwise(".*?")
    return concat(
        lit(r"(?is)\A(?>"),
        prefix,
        body,
        when(pattern.endswith("|"), r"\z)").otherwise(")"),
    )
