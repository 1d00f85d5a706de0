"""Column expressions that extract the host and site section from a URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skips the scheme, credentials, "www." and port. Group 1 is the host, group 2 the first directory.
_URL_PATTERN = r"^\s*(?:[a-z0-9+.-]*:?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"


def _extract_url_part(url_col: str, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(F.lower(url_col), _URL_PATTERN, group), F.lit("")
    )


def extract_host(url_col: str) -> Column:
    """Return the lowercase host without ``www.``, or an empty string if the URL or host is missing."""
    return _extract_url_part(url_col, 1)


def extract_section(url_col: str) -> Column:
    """Return the path's first directory in lowercase, or an empty string if there is none."""
    return _extract_url_part(url_col, 2)
