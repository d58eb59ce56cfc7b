"""Reference DuckDB SQL that computes the fully specified columns of some ``queries`` reports without using indexes."""

_WORDS_CTE = r"""words AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM words
)"""

PAGE_SITE_RULES_SQL = """
WITH rules(host, path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
GROUP BY ALL
"""

DOCUMENT_AND_SOURCE_SIZES_SQL = f"""
WITH {_WORDS_CTE}
SELECT doc_id, len(words) AS size, (sum(len(words)) OVER (PARTITION BY source))::BIGINT AS source_size FROM words
"""

NON_REPEATED_WORDS_SQL = f"""
WITH {_WORDS_CTE}, windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) END AS passage
    FROM placed
), counted AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

BASE_QUALITY_MEASURES_SQL = rf"""
WITH {_WORDS_CTE}, phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
), lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM words
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        (SELECT count(*) - count(DISTINCT line) FROM lines
            WHERE lines.doc_id = words.doc_id AND regexp_matches(line, '[^\x20\x09-\x0D]')) AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM repeated WHERE repeated.doc_id = words.doc_id) AS n_repeat_words
    FROM words
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM measured
"""
