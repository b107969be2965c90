"""Column expressions for parsing URLs. All components are empty if the URL is null or has no ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def extract_host(url_col: str) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(
        _extract_part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url_col: str) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_part(url_col, 2)


def extract_query(url_col: str) -> Column:
    """Extract the query string: the text after the ``?`` that ends the path, up to ``#``."""
    return _extract_part(url_col, 3)


def _extract_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PATTERN, group)
