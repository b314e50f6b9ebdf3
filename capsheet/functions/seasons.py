"""Season labels and end years.

A season is keyed by its end year: the 2023-24 season is year 2024.
Functions ending in ``_sql`` take and return Spark SQL expression text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capsheet.functions.text import trim_ws_sql

_SIGNED_INT = r"^[+-]?[0-9]+$"


def season_label_sql(year: str) -> str:
    """End year to label: 2024 gives ``2023-24`` and 2000 gives ``1999-00``."""
    return f"format_string('%d-%02d', {year} - 1, pmod({year}, 100))"


def season_to_year_sql(label: str) -> str:
    """Parse a label the way the service does, odd labels included.

    The label must have exactly one hyphen with a signed integer on each side
    (after trimming), else the result is null. With start ``s`` and end text
    ``x``: ``00`` gives s + 1; an ``x`` below the last two digits of ``s`` is
    appended to the first two digits of ``s`` (``1999-01`` gives 1901, ``2023-5``
    gives 205); anything else gives s + 1 (``2023-2024`` gives 2024).
    """
    left = trim_ws_sql(f"get(split({label}, '-', -1), 0)")
    right = trim_ws_sql(f"get(split({label}, '-', -1), 1)")
    start = f"try_cast({left} AS BIGINT)"
    start_text = f"CAST({start} AS STRING)"
    return (
        f"CASE WHEN size(split({label}, '-', -1)) = 2 AND {left} RLIKE r'{_SIGNED_INT}' "
        f"AND {right} RLIKE r'{_SIGNED_INT}' THEN try_cast("
        f"CASE WHEN {right} = '00' THEN {start} + 1 "
        f"WHEN try_cast({right} AS BIGINT) < try_cast(substring({start_text}, -2, 2) AS BIGINT) "
        f"THEN try_cast(concat(substring({start_text}, 1, 2), {right}) AS BIGINT) "
        f"ELSE {start} + 1 END AS INT) END"
    )


def strict_season_year_sql(label: str) -> str:
    """End year of a well-formed label such as ``2019-20``, else null.

    Only four digits, a hyphen and two digits equal to (start + 1) mod 100 pass;
    no trimming, so `` 2019-20`` and ``2019-2020`` give null.
    """
    start = f"try_cast(substring({label}, 1, 4) AS INT)"
    end = f"try_cast(substring({label}, 6, 2) AS INT)"
    return (f"CASE WHEN {label} RLIKE r'^[0-9]{{4}}-[0-9]{{2}}\\z' AND {end} = pmod({start} + 1, 100) "
            f"THEN {start} + 1 END")


def season_label(year: str) -> Column:
    return F.expr(season_label_sql(year))


def season_to_year(label: str) -> Column:
    return F.expr(season_to_year_sql(label))


def strict_season_year(label: str) -> Column:
    return F.expr(strict_season_year_sql(label))
