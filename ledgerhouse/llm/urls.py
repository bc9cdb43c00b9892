"""Column expressions for parsing URLs. Any string is accepted; nulls and strings without ``://`` yield empty parts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowercased."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?``, ``#`` or the end."""
    return _extract_url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string: the text after the path and ``?`` up to ``#`` or the end."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))
