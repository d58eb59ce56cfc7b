"""All keys, passwords, users and hosts in this file are fake test data and grant no access."""

import random
import re

from sporeprint.llm.credentials import (
    CREDENTIAL_RULES,
    find_credentials,
    redact_credentials,
)
from sporeprint.llm.queries import scan_secrets
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    collect_by_id,
    documents,
    sha256,
    read_parquet_rows,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 3
FAKE_BASE64_SECRET = "Made/Up+4Test" * 3 + "x"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
STRONG_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def strong_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(STRONG_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_findings(spark, texts, **options):
    rows = collect_by_id(find_credentials(documents(spark, texts), **options))
    return [rows[doc_id].findings for doc_id in range(len(texts))]


def test_scan_matches_reference_regexes_without_python_udfs(spark, tables):
    result = scan_secrets(spark, tables)
    rows = collect_by_id(result)
    for doc in read_parquet_rows(tables):
        spans = strong_spans(doc["text"])
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in STRONG_RULES]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert rows[doc["doc_id"]][1:] == (*counts, sha256(serialized), serialized)
    assert sum(
        row.n_assign for row in rows.values()
    ) > 5 and "Python" not in get_physical_plan(result)


def test_strong_spans_use_code_point_offsets_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "toKen",
        "AKIA",
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET[:23],
        "abc",
        "user",
        *":==  \"'\n🍄é-",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)] + [
        "token:token:abcdefg"
    ]
    actual = [
        [(f.kind, f.start, f.end) for f in findings if f.strong]
        for findings in collect_findings(spark, texts)
    ]
    assert actual == list(map(strong_spans, texts))


def test_weak_matches_require_nearby_partner_in_same_scope(spark):
    expected = {
        f"checksum {FAKE_BASE64_SECRET}": [],
        "user: ann host: db.example": [],
        f"pwd=abc {FAKE_BASE64_SECRET}": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_BASE64_SECRET}": [
            FAKE_ACCESS_KEY,
            FAKE_BASE64_SECRET,
        ],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_BASE64_SECRET}": [FAKE_ACCESS_KEY],
        f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_BASE64_SECRET}": [FAKE_ACCESS_KEY],
        f"{FAKE_BASE64_SECRET}{' ' * 50}{FAKE_ACCESS_KEY}": [
            FAKE_BASE64_SECRET,
            FAKE_ACCESS_KEY,
        ],
        f"{FAKE_BASE64_SECRET}{' ' * 51}{FAKE_ACCESS_KEY}": [FAKE_ACCESS_KEY],
        "🍄 Server=db.example;Uid=ann;Pwd=abc;": [
            "Server=db.example",
            "Uid=ann",
            "Pwd=abc",
        ],
        "see postgres://ann:abc@db.example:5432/shop": [
            "ann",
            "abc",
            "db.example:5432",
        ],
        "redis://cache.example token=madeup1": [
            "redis://cache.example",
            "token=madeup1",
        ],
    }
    actual = collect_findings(spark, expected, reach=50)
    assert {
        text: [text[f.start : f.end] for f in findings]
        for text, findings in zip(expected, actual)
    } == expected
    assert [finding.partners for finding in actual[8]] == [
        ["secret"],
        ["secret"],
        ["endpoint", "identifier"],
    ]


def link_parts_brute_force(text, max_distance):
    """Yield the start, end, kind and partner roles of each reported credential part by comparing all pairs."""
    scope_ends = [
        match.start()
        for match in re.finditer(
            r"\n[ \t]*(-{3,}|\[[^][\n]{1,80}])?[ \t\r]*(?=\n)", text
        )
    ]
    parts = sorted(
        (match.start() + re.match(rule.lead, match[0]).end(), rank, match.end(), rule)
        for rank, rule in enumerate(CREDENTIAL_RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.confirm, match[0], re.ASCII)
    )
    for start, _, end, rule in parts:
        partners = {
            other_rule.role
            for other_start, _, other_end, other_rule in parts
            if (rule.role == "secret") != (other_rule.role == "secret")
            and 0 <= max(other_start - end, start - other_end) <= max_distance
            and not any(
                min(start, other_start) < boundary <= max(start, other_start)
                for boundary in scope_ends
            )
        }
        if partners or rule.strong or rule.alone:
            yield start, end, rule.name, sorted(partners)


def test_linking_matches_brute_force_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_BASE64_SECRET,
        FAKE_HEX_SECRET,
        "user=ann",
        "pwd='a b'",
        "host: db.example",
        "redis://cache.example",
        "token=a!cdef",
    ]
    fragments += [
        "ftp://ann:p@ss@files.example",
        "\n",
        "\n---\n",
        "\n[other]\n",
        "é🍄",
        "x" * 15,
        "y" * 45,
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    actual = [
        [(*f[:3], f.partners) for f in findings]
        for findings in collect_findings(spark, texts, reach=30)
    ]
    assert actual == [list(link_parts_brute_force(text, 30)) for text in texts]
    assert (
        len({finding[2] for findings in actual for finding in findings})
        >= len(CREDENTIAL_RULES) - 1
    )


def test_url_credentials_have_no_length_limit(spark):
    logins = [("ann", "p" * 129), ("u" * 300, "p:@" * 1000), ("", "p" * 200_000)]
    texts = [
        f"postgres://{user}:{password}@db.example/shop" for user, password in logins
    ]
    for text, login, findings in zip(texts, logins, collect_findings(spark, texts)):
        assert [text[f.start : f.end] for f in findings] == [
            *filter(None, login),
            "db.example",
        ]


def test_redaction_masks_entire_assigned_value(spark):
    expected = {
        'password = "Summer!2024#madeup" ok': '*" ok',
        'password = "ab!cdefghij"': '*"',
        "secret: 'made up \\' phrase', ok": "*', ok",
        "API_KEY=made$up&key; ok": "* ok",
        'token="never closed\nok': "*\nok",
        'user=ann pwd="two words" ok': '* *" ok',
        "f(token=madeup12), ok": "f(*), ok",
        "The token: none, really.": "The token: none, really.",
    }
    rows = sorted(redact_credentials(documents(spark, expected), mask="*").collect())
    assert [row.text for row in rows] == list(expected.values())


def test_finds_all_credentials_in_large_dump(spark):
    (findings,) = collect_findings(spark, ["user=ann pwd=abc\n" * 4000])
    assert len(findings) == 8000 and findings[-1].end == 17 * 4000 - 1


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [
        f'é token = "{FAKE_HEX_SECRET}" 🍄 {FAKE_ACCESS_KEY} end',
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET,
        "clean",
        None,
    ]
    rows = sorted(redact_credentials(documents(spark, texts), mask="*").collect())
    assert [row.text for row in rows] == ['é *" 🍄 * end', "*", "*", "clean", None]


def test_edge_case_rows(spark):
    docs = make_edge_case_docs(spark)
    assert find_credentials(docs).select("findings", "digest").collect() == [
        ([], "mine")
    ] * len(EDGE_CASE_ROWS)
    assert sorted(redact_credentials(docs).collect(), key=str) == sorted(
        docs.collect(), key=str
    )
    assert collect_findings(spark, []) == []
