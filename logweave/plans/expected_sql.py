"""DuckDB statements that state what the table queries return, used to test them.

Each statement runs over the landing tables registered as views under their own names. The
shared prelude ``TIMES_SQL`` defines a log line's time exactly as the library parses it.
"""

from __future__ import annotations

from logweave.functions.digits import ASCII_EQUIVALENTS, NON_ASCII_DIGITS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def time_sql(text: str) -> str:
    """The 32-bit time that the expression ``text`` spells, or NULL."""
    plain = f"translate({text}, {_quote(NON_ASCII_DIGITS)}, {_quote(ASCII_EQUIVALENTS)})"
    return f"CASE WHEN regexp_full_match({plain}, '[+-]?[0-9]+') THEN TRY_CAST({plain} AS INTEGER) END"


# Parsed time of every log line (NULL when not a whole 32-bit integer).
PARSED_SQL = f"""
parsed AS (SELECT *, {time_sql("value")} AS t FROM log_lines),
valid AS (SELECT * FROM parsed WHERE t IS NOT NULL)"""

TOKENS_SQL = r"""
tokens AS (
  SELECT line_id, file_name, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word
  FROM prose_lines)"""


def with_prelude(body: str, *parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n" + body
