"""Column expressions for parsing URLs and HTML pages."""

from __future__ import annotations

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring_index,
    translate,
)

_ATTRIBUTES_PATTERN = r"""(?:\s(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)?"""
# Comments and scripts are matched only to skip them, since a title inside them is not an element. The capture
# group includes the ">" of the opening tag, which distinguishes an empty title from a skipped match.
_TITLE_PATTERN = rf"(?is)<!--.*?-->|<script[\s>].*?</script\s*>|<title{_ATTRIBUTES_PATTERN}(>.*?)</title\s*>"


def extract_page_title(page: Column) -> Column:
    """Extract the text of the first title element, unescaping HTML entities once; null if there is none."""
    first_match = get(
        array_remove(regexp_extract_all(page, lit(_TITLE_PATTERN), 1), ""), 0
    )
    return arrow_udf(_unescape, "string")(substr(first_match, lit(2)))


def common_name(title: Column) -> Column:
    """Extract the common name from a "Common name (Scientific name)" taxon page title; empty for a null title."""
    return coalesce(substring_index(title, " (", 1), lit(""))


def url_host(url: Column) -> Column:
    """Extract the host and lowercase its ASCII letters; empty if the URL has no ``://``."""
    host = regexp_extract(url, r"://([^/:?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _unescape(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and html.unescape(text) for text in texts.to_pylist()], pa.string()
    )
