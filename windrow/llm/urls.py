"""Column expressions for URL parsing. All parts are empty if the URL is null or lacks ``://``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end of the URL."""
    return _extract_url_part(url, 2)


def url_section(url: Column) -> Column:
    """Extract the first directory of the path, or an empty string if there is none."""
    return regexp_extract(url_path(url), "^/([^/]*)/", 1)


def url_tokens(url: Column) -> Column:
    """Extract distinct lowercase alphabetic tokens, prefixed by URL part, as in ``path:news``."""

    def tokenize_part(part: str, group: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{part}:"), token))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )
