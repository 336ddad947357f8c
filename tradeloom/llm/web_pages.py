"""Column expressions that extract language signals from raw HTML and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
)

# Markup and site-wide boilerplate, whose language may differ from the page's. Unclosed elements match to end of input.
_NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w{1,31};"
_HTML_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_META_LANGUAGE_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
# The registered domain is the last two labels of a host, or three for suffixes such as co.uk and com.mx.
_REGISTERED_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.]++))$"
)


def visible_text(html: Column | str) -> Column:
    return regexp_replace(html, _NON_CONTENT_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Return the primary language subtag from ``<html lang>``, else the content-language meta tag, else null."""
    candidates = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in (_HTML_LANGUAGE_PATTERN, _META_LANGUAGE_PATTERN)
    )
    return lower(coalesce(*candidates))


def host_of(url: Column | str) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or an empty string if there is none."""
    return lower(rtrim(regexp_extract(url, _HOST_PATTERN, 1), lit(".")))


def site_of(host: Column | str) -> Column:
    """Return the host's registered domain. A host without dots is returned unchanged."""
    return coalesce(
        nullif(regexp_extract(host, _REGISTERED_DOMAIN_PATTERN, 1), lit("")), host
    )


def suffix_of(host: Column | str) -> Column:
    return regexp_extract(host, r"\.([a-z-]++)$", 1)
