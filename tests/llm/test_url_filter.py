import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, spark_partition_id

from sporeprint.llm import url_filter
from sporeprint.llm.__main__ import main
from sporeprint.llm.queries import SITE_RULES, filter_urls
from sporeprint.llm.queries_sql import PAGE_SITE_RULES_SQL
from sporeprint.llm.url_filter import (
    UNWANTED_PATTERNS,
    compile_rules,
    index_rules,
    classify_urls,
    build_rule_table,
)
from sporeprint.workspace import create_local_df
from tests.comparison import assert_matches_sql, settings
from tests.llm.corpora import with_colliding_columns

PAGES_SCHEMA = "page_id long, url string"


def collect_url_verdicts(spark, urls, site_rules=(), patterns=()):
    pages_df = create_local_df(spark, list(enumerate(urls)), PAGES_SCHEMA)
    return sorted(
        classify_urls(pages_df, build_rule_table(spark, site_rules, patterns)).collect()
    )


def test_site_rules_match_sql(spark, tables):
    assert_matches_sql(
        filter_urls(spark, tables).drop("pattern", "verdict"),
        tables,
        PAGE_SITE_RULES_SQL,
    )


def test_cli_saves_report(spark, tiny, tmp_path):
    main(["filter_urls", "--data", tiny, "--save", f"{tmp_path}/verdicts"])
    assert sorted(spark.read.parquet(f"{tmp_path}/verdicts").collect()) == sorted(
        filter_urls(spark, tiny).collect()
    )


def test_url_parsing_and_rule_precedence(spark):
    expected = {
        "http://WWW.Example.NET/en/a?x=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/a": ("example.net", "/EN/a", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?b=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://internet/x://a.net/": ("internet", "/x://a.net/", None, "allow"),
        "http://É\n.net/\n#a": ("É\n.net", "/\n", "net/", "block"),
        "https://casino.org/fr/#top": ("casino.org", "/fr/", "org/fr/", "allow"),
        "https://Casino-win.example.com/": (
            "casino-win.example.com",
            "/",
            None,
            "block",
        ),
        "https://example.com/downloads": ("example.com", "/downloads", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_verdicts(spark, expected, SITE_RULES, UNWANTED_PATTERNS)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        expected.values()
    )


def test_token_index_has_no_false_negatives_for_random_patterns(spark):
    rng = random.Random(1)
    tokens = ["ab", "abc", "b", "ca", "X1"]

    def make_random_fragment(separators, count):
        return "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(count)
        )

    def to_reference_regex(pattern):
        body = re.escape(pattern.removeprefix("||").removesuffix("|"))
        body = body.replace(r"\*", ".*").replace(r"\^", "(?:^|$|[^a-z0-9])")
        return (
            r"^(?:[^/?#]*\.)?" * pattern.startswith("||")
            + body
            + "$" * pattern.endswith("|")
        )

    urls = [
        make_random_fragment(".-", 2)
        + make_random_fragment("/", 1)
        + make_random_fragment(["/", "?", "+", ""], 2)
        for _ in range(300)
    ]
    pattern_separators = ["*", "^", ".", "/", "?", "+", ""]
    patterns = {
        rng.choice(["||", "^", "/", ""])
        + make_random_fragment(pattern_separators, 3)
        + rng.choice(["", "", "|"])
        for _ in range(300)
    }
    rows = collect_url_verdicts(
        spark,
        [f"http://{url}" for url in urls],
        patterns=[("block", pattern) for pattern in patterns],
    )
    matches_per_url = [
        [
            pattern
            for pattern in patterns
            if re.search(to_reference_regex(pattern), url, re.I)
        ]
        for url in urls
    ]
    assert 30 < sum(map(bool, matches_per_url)) < 290
    assert [row.pattern for row in rows] == [
        max(matches, key=lambda p: (len(p), p), default=None)
        for matches in matches_per_url
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_random_site_rules_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)

    def make_random_site(max_parts):
        host, path = (
            rng.choices(
                ["a", "ab", "b-a", "é", "c1"], k=rng.randint(min_parts, max_parts)
            )
            for min_parts in (1, 0)
        )
        return ".".join(host), "/".join(["", *path]) + rng.choice(["", "/"])

    rules = {(rng.choice(["allow", "block"]), *make_random_site(2)) for _ in range(60)}
    sites = [make_random_site(3) for _ in range(400)]
    rows = collect_url_verdicts(
        spark, [f"http://{host}{path}?a.b/" for host, path in sites], rules
    )
    for row, (host, path) in zip(rows, sites, strict=True):
        matches = [
            (len(h + p), action, h + p)
            for action, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (row.verdict, row.rule) == max(matches, default=(0, "allow", None))[1:]
    assert 40 < sum(row.rule is not None for row in rows) < 400


def test_hot_token_does_not_skew_partitions_without_broadcast_or_aqe(
    spark, monkeypatch
):
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", 0)
    tokens_df = spark.range(0, 16_000, 1, 32).selectExpr(
        "id", "explode(array('', 'www', string(id))) AS token"
    )
    index_df = create_local_df(
        spark, [("", "track"), ("7", "/7/")], "token string, pattern string"
    )
    static_plan_conf = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
    }
    with settings(
        spark, {f"spark.sql.{name}": value for name, value in static_plan_conf.items()}
    ):
        partition_sizes = Counter(
            url_filter.join_candidate_rules(tokens_df, index_df)
            .select(spark_partition_id())
            .collect()
        )
    assert (
        partition_sizes.total() == 16_001 and max(partition_sizes.values()) < 16_000 / 4
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = build_rule_table(
        spark,
        [("block", "shop.example.com", "/")],
        [("block", "/com/ban*"), ("block", "track")],
    )
    tokens_df = create_local_df(
        spark, [("com",)] * 5 + [("example",)] * 3 + [("shop",)], "token string"
    )
    index_df = index_rules(compile_rules(rules_df), tokens_df).select(
        coalesce("rule", "pattern"), "token"
    )
    assert dict(index_df.collect()) == {
        "shop.example.com/": "shop",
        "/com/ban*": "com",
        "track": "",
    }


def test_handles_allow_overrides_ties_and_invalid_rules(spark):
    site_rules = [
        ("allow", "a.org", "/"),
        ("block", "a.org", "/"),
        (None, "b.org", "/"),
        ("block", None, "/"),
    ]
    patterns = [
        ("block", "^ads^"),
        ("block", "^ads^"),
        ("allow", "/ok"),
        ("block", None),
        ("block", ""),
    ]
    rows = collect_url_verdicts(
        spark,
        ["x://a.org/", "x://b.org/ads/ok", "x://b.org/ads", "x://b.org/"],
        site_rules,
        patterns,
    )
    assert [row.verdict for row in rows] == ["block", "allow", "block", "allow"]


def test_preserves_duplicate_row_count_when_multiple_rules_match(spark):
    pages_df = spark.range(140_000).selectExpr(
        "CAST(NULL AS long) AS page_id", "'x://a.net/casino' AS url"
    )
    rules_df = build_rule_table(
        spark, SITE_RULES, [("block", "asin"), ("block", "a*o"), ("block", "^casino^")]
    )
    assert classify_urls(pages_df, rules_df).groupBy(
        "rule", "verdict"
    ).count().collect() == [("net/", "block", 140_000)]


def test_handles_edge_case_inputs(spark):
    rules_df = build_rule_table(spark, SITE_RULES, [("block", "a*a*a*a*a*b")])
    rows = [
        (1, "x://a.net/"),
        (1, "x://a.net/"),
        (None, None),
        (2, "x://" + "a" * 200_000),
    ]
    result_df = classify_urls(
        with_colliding_columns(create_local_df(spark, rows, PAGES_SCHEMA)), rules_df
    ).select("page_id", "verdict")
    assert sorted(result_df.collect(), key=str) == [
        (1, "block"),
        (1, "block"),
        (2, "allow"),
        (None, "allow"),
    ]
    assert collect_url_verdicts(spark, [], SITE_RULES) == []
    assert collect_url_verdicts(spark, ["x://a.net/"])[0].verdict == "allow"
