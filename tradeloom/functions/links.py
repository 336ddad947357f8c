"""Link extraction, redirect unwrapping and URL classification for HTML email bodies."""

from __future__ import annotations

import json
from collections.abc import Sequence
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rtrim,
    split,
    transform,
    try_element_at,
    try_url_decode,
    unhex,
    when,
)

from tradeloom.functions.text import (
    ColumnOrName,
    as_column,
    contains_any,
    empty_to_null,
    first_non_empty,
    trim,
)

# Used to distinguish an email's footer and static asset links from its report links.
NOISE_HOSTS = ("social.example", "cdn.example")
OPT_OUT_HINTS = (
    "unsubscribe",
    "berhenti-berlangganan",
    "optout",
    "opt-out",
    "email-preferences",
)
ASSET_EXTENSIONS = (
    "png",
    "jpg",
    "jpeg",
    "gif",
    "bmp",
    "svg",
    "ico",
    "webp",
    "css",
    "js",
    "woff",
    "woff2",
    "ttf",
)

# The email gateway rewrites links to redirect through this host.
REDIRECT_HOST = "safelinks.example"

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_TAG_REST = rf"(?:[^>=]++|=\s*+{_QUOTED}?)*+>"
_MARKUP = rf"(?s)<!--.*?-->|<[A-Za-z/!?]{_TAG_REST}"
_OTHER_ATTRIBUTE = rf"[\s/]*+[^\s=>]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"
_BARE_URL = r"""(?U)https?://[^\s<>"']++"""
_ENTITY_BOUNDARY = r"(?=&#?\w{1,31};)|(?<=;)(?<=&#?\w{1,31};)"
_ENTITY_TEXTS = json.dumps(
    {f"&{name}": text for name, text in html5.items() if name.endswith(";")}
)


def extract_link_candidates(html: ColumnOrName) -> Column:
    """Extract anchor targets followed by bare URLs outside tags, each group in document order.

    An anchor's ``originalsrc``, where the email client stores the URL before any rewriting, takes
    precedence over its ``href``. Tags are matched by regex; no DOM is built.
    """
    anchors = F.filter(
        regexp_extract_all(html, lit(_MARKUP), 0), lambda tag: tag.rlike(r"^<[aA][\s/]")
    )
    targets = transform(
        anchors,
        lambda tag: first_non_empty(
            _extract_attribute(tag, "originalsrc"), _extract_attribute(tag, "href")
        ),
    )
    bare_urls = regexp_extract_all(
        regexp_replace(html, _MARKUP, " "), lit(_BARE_URL), 0
    )
    return concat(array_compact(targets), bare_urls)


def _extract_attribute(anchor: Column, name: str) -> Column:
    assignment = rf"[\s/]*+{name}\s*+=\s*+"
    value = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return regexp_extract(
        anchor,
        rf"(?i)^<a(?:(?!{assignment}){_OTHER_ATTRIBUTE})*+{assignment}{value}",
        1,
    )


def decode_entities(text: ColumnOrName) -> Column:
    """Decode numeric and named HTML entities in a single pass.

    The trailing semicolon is required, so a query parameter such as ``&copy=1`` is preserved.
    """
    tokens = split(text, _ENTITY_BOUNDARY)
    return array_join(
        transform(tokens, lambda token: coalesce(_decode_entity(token), token)), ""
    )


def _decode_entity(token: Column) -> Column:
    code_point = coalesce(
        regexp_substr(token, lit(r"(?<=^&#)\d{1,7}(?=;)")),
        conv(regexp_substr(token, lit(r"(?<=^&#[xX])\p{XDigit}{1,6}(?=;)")), 16, 10),
    ).cast("int")
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    decoded_numeric = when(
        is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
    decoded_named = try_element_at(
        from_json(lit(_ENTITY_TEXTS), "map<string, string>"), token
    )
    return when(token.startswith("&"), coalesce(decoded_numeric, decoded_named))


def tidy_url(candidate: ColumnOrName) -> Column:
    """Decode HTML entities in a URL, then strip surrounding whitespace and trailing punctuation."""
    return rtrim(trim(decode_entities(candidate)), lit(".,;)"))


def is_web_url(url: ColumnOrName) -> Column:
    return as_column(url).rlike("^(?i)https?://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host. Unlike ``parse_url``, this accepts spaces and other unescaped characters."""
    return lower(regexp_extract(url, r"^[^:/?#]+://(?:[^/?#]*@)?([^:/?#]*)", 1))


def percent_decode(text: ColumnOrName) -> Column:
    """Decode ``%XX`` escapes once, preserving plus signs and percent signs that do not start an escape."""
    escaped = regexp_replace(
        regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"), r"\+", "%2B"
    )
    return try_url_decode(escaped)


def unwrap_redirect(url: ColumnOrName, redirect_host: str = REDIRECT_HOST) -> Column:
    """Extract the target of a gateway redirect. It is decoded only once, as double decoding breaks signed URLs."""
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    target = empty_to_null(regexp_extract(query, r"(?:^|&)url=([^&]+)", 1))
    return coalesce(
        when(url_host(url).endswith(redirect_host), percent_decode(target)), url
    )


def is_noise_url(url: ColumnOrName, noise_hosts: Sequence[str] = NOISE_HOSTS) -> Column:
    """Check whether a URL points to a noise host (including subdomains), an opt-out page or a static asset."""
    path = regexp_extract(url, r"^(?:[^:/?#]+://[^/?#]*)?([^?#]*)", 1)
    return (
        contains_any(
            concat(lit("."), url_host(url), lit("/")),
            [f".{host}/" for host in noise_hosts],
        )
        | contains_any(url, OPT_OUT_HINTS, ignore_case=True)
        | path.rlike(rf"(?i)\.(?:{'|'.join(ASSET_EXTENSIONS)})\z")
    )
