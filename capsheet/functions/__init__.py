"""Column expressions shared by the jobs, written as Spark SQL text so each is
handed to Spark in one piece. All are built-in functions and stay inside
whole-stage code generation. ``*_sql`` variants return the text for use in
``selectExpr``, ``where`` and ``spark.sql``."""

from capsheet.functions.money import (
    PLAIN_DECIMAL, money_long, money_long_sql, money_short, money_short_sql, money_value,
    money_value_sql, plain_decimal_text_sql, readable_money_sql,
)
from capsheet.functions.numbers import fixed, fixed_sql, round2, round2_sql
from capsheet.functions.seasons import (
    season_label, season_label_sql, season_to_year, season_to_year_sql, strict_season_year,
    strict_season_year_sql,
)
from capsheet.functions.text import (
    contains_ci, contains_ci_sql, highlight_first, highlight_first_sql, trim_ws, trim_ws_sql,
)

__all__ = [
    "PLAIN_DECIMAL", "money_long", "money_long_sql", "money_short", "money_short_sql",
    "money_value", "money_value_sql", "plain_decimal_text_sql", "readable_money_sql",
    "fixed", "fixed_sql", "round2", "round2_sql",
    "season_label", "season_label_sql", "season_to_year", "season_to_year_sql",
    "strict_season_year", "strict_season_year_sql",
    "contains_ci", "contains_ci_sql", "highlight_first", "highlight_first_sql",
    "trim_ws", "trim_ws_sql",
]
