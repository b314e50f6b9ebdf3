"""Text helpers: white-space trimming and literal, case-insensitive search.

Functions ending in ``_sql`` take and return Spark SQL expression text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space as Python's str.strip() sees it for ASCII text.
EDGE_WS = r"^[\s\x0b\x0c]+|[\s\x0b\x0c]+$"


def trim_ws_sql(c: str) -> str:
    """Remove surrounding spaces, tabs, carriage returns and newlines."""
    return f"regexp_replace({c}, r'{EDGE_WS}', '')"


def contains_ci_sql(text: str, query: str) -> str:
    """True when lower-cased ``query`` occurs literally in lower-cased ``text``.
    ``instr`` is a plain substring search, so ``.`` and ``%`` are not special."""
    return f"(instr(lower({text}), lower({query})) > 0)"


def highlight_first_sql(text: str, query: str) -> str:
    """Wrap the first case-insensitive match of ``query`` in ``<strong>`` tags,
    keeping the text's own case."""
    # The match is sought in the text itself, as lower-casing can change a text's length.
    literal = f"concat(r'(?isu)^(.*?)(\\Q', replace({query}, r'\\E', r'\\E\\\\E\\Q'), r'\\E)')"
    return f"regexp_replace({text}, {literal}, r'$1<strong>$2</strong>')"


def trim_ws(c: str) -> Column:
    return F.expr(trim_ws_sql(c))


def contains_ci(text: str, query: str) -> Column:
    return F.expr(contains_ci_sql(text, query))


def highlight_first(text: str, query: str) -> Column:
    return F.expr(highlight_first_sql(text, query))


def sql_string(s: str) -> str:
    """``s`` as a Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
