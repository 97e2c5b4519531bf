"""Column expressions for parsing and canonicalizing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.frames import or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that only identify the traffic source.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]*|fbclid|gclid|msclkid|ref)(=|$)"


def url_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return F.translate(
        F.regexp_extract(or_empty(url), _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return F.regexp_extract(or_empty(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: str | Column) -> Column:
    """Normalize a URL so that URLs for the same page compare equal. Return null if it has no host.

    Removes the scheme, credentials, `www.`, a trailing dot or default port on the host, repeated and trailing
    slashes, an index file name, tracking parameters and the fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(
        F.regexp_replace(url_path(url), "//+", "/"), r"/(index\.(html?|php))?\z", ""
    )
    params = F.split(F.regexp_extract(or_empty(url), _URL_PARTS_PATTERN, 3), "&")
    canonical_params = F.sort_array(
        F.filter(
            params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
        )
    )
    query = F.nullif(F.array_join(canonical_params, "&"), F.lit(""))
    return F.when(url_host(url) != "", F.concat_ws("?", F.concat(host, path), query))
