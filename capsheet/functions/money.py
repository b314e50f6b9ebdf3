"""Money as the service stores and shows it.

Stored money is text such as ``$12,345,670``. Reading it deletes every ``$`` and
``,`` and trims white space; what remains counts only when it is a plain decimal
number, and anything else (null, empty, ``N/A``, ``nan``, ``inf``, ``$3.31M``,
``1234d``, ``1_000``) reads as 0.0.

Functions ending in ``_sql`` take and return Spark SQL expression text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capsheet.functions.numbers import fixed_sql
from capsheet.functions.text import trim_ws_sql

# Optional sign, digits with an optional fraction or a leading-dot fraction,
# optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def plain_decimal_text_sql(c: str) -> str:
    """The money text with ``$`` and ``,`` deleted and white space trimmed."""
    return trim_ws_sql(f"translate(CAST({c} AS STRING), '$,', '')")


def readable_money_sql(c: str) -> str:
    """True when the money text reads as a number."""
    return f"coalesce({plain_decimal_text_sql(c)} RLIKE r'{PLAIN_DECIMAL}', false)"


def money_value_sql(c: str) -> str:
    """Money text to a double; unreadable text gives 0.0. Numeric input is cast."""
    t = plain_decimal_text_sql(c)
    return f"CASE WHEN {t} RLIKE r'{PLAIN_DECIMAL}' THEN try_cast({t} AS DOUBLE) ELSE 0.0D END"


def money_long_sql(x: str) -> str:
    """``$`` then the value with comma separators and two decimals: ``$1,234.50``."""
    return f"concat('$', format_number({x}, 2))"


def money_short_sql(x: str) -> str:
    """Compact money: ``$4.08B``, ``$2.21M``, ``$4K`` or ``$999.50``.

    The unit is picked from the unrounded value, so 999999 shows as ``$1000K``,
    and negative amounts are never shortened.
    """
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN {x} >= 1e9D THEN concat('$', {fixed_sql(f'{x} / 1e9D', 2)}, 'B') "
        f"WHEN {x} >= 1e6D THEN concat('$', {fixed_sql(f'{x} / 1e6D', 2)}, 'M') "
        f"WHEN {x} >= 1e3D THEN concat('$', {fixed_sql(f'{x} / 1e3D', 0)}, 'K') "
        f"ELSE concat('$', {fixed_sql(x, 2)}) END"
    )


def money_value(c: str) -> Column:
    return F.expr(money_value_sql(c))


def money_long(x: str) -> Column:
    return F.expr(money_long_sql(x))


def money_short(x: str) -> Column:
    return F.expr(money_short_sql(x))
