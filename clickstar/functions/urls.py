"""Extract components of page and referrer URLs.

Trackers send URLs with spaces and invalid characters, which Spark's `parse_url` rejects.
These functions use only string operations, so they never fail and do not percent-decode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_AUTHORITY_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"


def extract_domain(url: Column) -> Column:
    """Return the URL authority with every `www.` removed, preserving case, port and user info.

    Returns an empty string if the URL has no authority. Returns null if the URL is null or
    empty, or if the authority contains only one of `[` and `]`.
    """
    authority = F.regexp_extract(url, _AUTHORITY_PATTERN, 1)
    is_valid = (authority.contains("[") == authority.contains("]")) & (url != "")
    return F.when(is_valid, F.replace(authority, F.lit("www.")))


def extract_country_code(domain: Column) -> Column:
    """Return the upper-cased TLD as the shop's country code, or null if the domain has no dot."""
    return F.when(domain.contains("."), F.upper(F.substring_index(domain, ".", -1)))


def is_external(referrer_domain: Column, page_domain: Column) -> Column:
    """Check whether the referrer domain is non-empty and differs from the page domain."""
    return (referrer_domain != "") & ~referrer_domain.eqNullSafe(page_domain)


def query_parameter(url: Column, name: str) -> Column:
    """Return the first raw value of a query parameter, or null if it is absent."""
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return F.get(
        F.regexp_extract_all(query, F.lit(rf"(?:\A|&){re.escape(name)}=([^&]*)")), 0
    )


def site_section(url: Column) -> Column:
    """Return the first directory in the URL path, or an empty string if there is none."""
    return F.coalesce(
        F.regexp_extract(url, _AUTHORITY_PATTERN + r"/([^/?#]*)/", 2), F.lit("")
    )
