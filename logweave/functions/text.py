"""Expressions over text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a non-empty run of characters other than the five delimiters space, tab, line
# feed, carriage return and form feed. Vertical tab, no-break space and every other character
# belong to tokens; case and punctuation are kept.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(value) -> Column:
    """ARRAY<STRING> of the tokens of a line in order; NULL for a NULL line."""
    return F.regexp_extract_all(_col(value), F.lit(TOKEN_PATTERN), 0)


def report_field(line, index: int) -> Column:
    """Field ``index`` (0-based) of a report line split at runs of white space."""
    return F.get(F.split(F.trim(_col(line)), r"\s+"), index)
