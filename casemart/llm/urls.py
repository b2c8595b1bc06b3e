"""Column expressions for parsing and canonicalizing URLs. All of them tolerate malformed input."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters used only for referral tracking.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, 2)


def extract_site(url: Column) -> Column:
    """Extract the host, stripping user info, the default port, a trailing dot and a leading ``www.``."""
    return F.regexp_replace(
        extract_host(url), r"(?s)\A(.*@)?(www\d?\.)?|\.?(:80|:443)?\z", ""
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, such as ``example.org/a?x=1&y=2``, or null if it has no host.

    Strips the scheme, fragment, duplicate and trailing slashes and tracking parameters, and sorts the query parameters.
    """
    return F.concat(
        F.nullif(extract_site(url), F.lit("")), _canonical_path_and_query(url)
    )


def reversed_host_key(url: Column) -> Column:
    """Return the canonical URL as a SURT-style key (``org,example)/a``), so a domain and its subdomains sort together.

    The key is never null, and spaces and control characters are replaced. Every URL without a host maps to ``)``.
    """
    reversed_host = F.array_join(F.reverse(F.split(extract_site(url), r"\.")), ",")
    return F.regexp_replace(
        F.concat(reversed_host, F.lit(")"), _canonical_path_and_query(url)),
        r"[\x00-\x20]",
        "%20",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _canonical_path_and_query(url: Column) -> Column:
    path = F.regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    return F.concat_ws(
        "?", path, F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    )
