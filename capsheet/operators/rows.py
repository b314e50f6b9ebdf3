"""First row per key and the collapse of traded players' statistics rows.

Both are hash aggregations keyed by the group, not windows: the partial
aggregation runs before the shuffle, so a key holding a large share of the rows
sends one partial row per input partition instead of all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The summary row of a player traded mid-season names the number of teams:
# "2TM", "3TM" or "4TM". Only one digit followed by "TM" counts.
TRADE_SUMMARY = r"^[0-9]TM\z"


def first_rows(df: DataFrame, keys: Sequence[str], order: str = "row_ord") -> DataFrame:
    """The row with the smallest ``order`` per ``keys``; rows equal in ``order`` are
    copies, so any of them will do. Column order is kept."""
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    picked = df.groupBy(*keys).agg(F.expr(f"min_by(struct({', '.join(rest)}), {order}) AS _first"))
    return picked.selectExpr(*[c if c in keys else f"_first.{c} AS {c}" for c in cols])


def collapse_traded(df: DataFrame, keys: Sequence[str], order: str = "row_ord",
                    team: str = "team") -> DataFrame:
    """One row per ``keys``: the first row, with the team of the last row when the
    group has two or more rows (copies included) and the first row's team is a
    trade summary such as ``2TM``. ``TOT`` and ``10TM`` are left as they are.

    Adds ``original_team`` (the first row's team) and ``n_rows``.
    """
    rest = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.expr(f"min_by(struct({', '.join(rest)}), {order}) AS _first"),
        F.expr(f"max_by({team}, {order}) AS _last_team"),
        F.expr("count(1) AS n_rows"),
    )
    collapsed = (f"CASE WHEN n_rows >= 2 AND _first.{team} RLIKE r'{TRADE_SUMMARY}' "
                 f"THEN _last_team ELSE _first.{team} END")
    cols = [f"{collapsed} AS {c}" if c == team else f"_first.{c} AS {c}" for c in rest]
    return agg.selectExpr(*keys, *cols, f"_first.{team} AS original_team", "n_rows")
