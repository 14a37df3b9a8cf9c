"""URL parsing and SURT-style (reversed-host) keys that sort a site's pages together."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, host, port, path and query. Every part is optional, so any string matches.
_URL_PATTERN = (
    r"(?s)^\s*(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#@]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"
)
_SCHEME, _HOST, _PORT, _PATH, _QUERY = range(1, 6)


def host_of(url: Column | str) -> Column:
    """Return the lowercase host without a leading ``www.`` or a trailing dot."""
    return F.regexp_replace(
        F.lower(_extract_url_part(url, _HOST)), r"^www\d*\.|\.$", ""
    )


def first_folder_of(url: Column | str) -> Column:
    """Return the first directory in the path, or an empty string for a root-level page."""
    return F.regexp_extract(_extract_url_part(url, _PATH), "^/([^/]*)/", 1)


def url_key(url: Column | str) -> Column:
    """Build a canonical key: ``https://www.Example.com/a/?y=2&x=1#top`` -> ``com,example)/a?x=1&y=2``.

    Drops the scheme, user info, default port, trailing slash and fragment, and sorts the query
    parameters. Keys contain no spaces or control characters. A null URL is treated as empty.
    """
    reversed_host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    port = _extract_url_part(url, _PORT)
    default_port = F.when(
        F.lower(_extract_url_part(url, _SCHEME)) == "https", "443"
    ).otherwise("80")
    path = F.regexp_replace(_extract_url_part(url, _PATH), "^/|/$", "")
    query = F.array_join(
        F.array_sort(F.split(F.lower(_extract_url_part(url, _QUERY)), "&")), "&"
    )
    key = F.concat(
        F.concat_ws(
            ":", reversed_host, F.when((port != "") & (port != default_port), port)
        ),
        F.lit(")/"),
        F.concat_ws("?", F.lower(path), F.when(query != "", query)),
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
