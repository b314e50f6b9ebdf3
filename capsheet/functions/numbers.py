"""Exact decimal rounding of doubles.

The service rounds with Python's ``round(x, 2)`` and ``'%.2f'``: the exact binary
value of the double is rounded, and exact ties go to the even digit, so 2.675
(stored as 2.67499999...) gives 2.67 and 0.125 gives 0.12. Spark's ``round`` and
``bround`` work on the decimal text of the double and disagree on such values;
``format_number`` formats the exact value with half-even rounding and agrees.

Functions ending in ``_sql`` take and return Spark SQL expression text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_sql(x: str, places: int) -> str:
    """``x`` as text with ``places`` decimals, exact half-even rounding, no separators."""
    return f"replace(format_number({x}, {places}), ',', '')"


def round2_sql(x: str) -> str:
    """``x`` rounded to two places from its exact binary value, as a double; infinities stay as they are."""
    return f"coalesce(try_cast({fixed_sql(x, 2)} AS DOUBLE), {x})"


def fixed(x: str, places: int) -> Column:
    return F.expr(fixed_sql(x, places))


def round2(x: str) -> Column:
    return F.expr(round2_sql(x))
