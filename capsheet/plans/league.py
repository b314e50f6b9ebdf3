"""League context per season: salary cap, team and win totals, payroll and the
price of a win.

The league payroll is teams times the cap (not the sum of actual salaries), and
the price of a win is that payroll over the season's total wins. Both season
tables hold one row per season, so when they meet a player table Spark's size
check broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsheet.functions.money import money_long_sql, money_short_sql, money_value_sql
from capsheet.functions.seasons import season_label_sql, season_to_year_sql, strict_season_year_sql
from capsheet.operators.rows import first_rows
from capsheet.sources.tables import Tables

PAYROLL_SQL = "CAST(total_teams AS DOUBLE) * salary_cap"
PRICE_SQL = "try_divide(league_payroll, CAST(total_wins AS DOUBLE))"


def season_table(df: DataFrame) -> DataFrame:
    """A season table (one row per season, a few dozen rows) gathered into one
    partition, so picking its first rows needs no shuffle stage."""
    return df.coalesce(1)


def caps_by_year(caps: DataFrame) -> DataFrame:
    """One cap row per end year parsed from the season label (first row counts);
    an empty 2022-dollar text is null."""
    keyed = season_table(caps).selectExpr(f"{season_to_year_sql('season')} AS year", "row_ord", "salary_cap",
                            "cap_2022_dollars").where("year IS NOT NULL")
    return first_rows(keyed, ["year"]).selectExpr(
        "year",
        f"{money_value_sql('salary_cap')} AS salary_cap",
        f"CASE WHEN cap_2022_dollars <> '' THEN {money_value_sql('cap_2022_dollars')} END AS cap_2022_dollars",
    )


def caps_by_label(caps: DataFrame) -> DataFrame:
    """Cap per year for scoring: the first row whose season is exactly the year's
    label (``2023-24`` for 2024)."""
    keyed = season_table(caps).selectExpr(f"{strict_season_year_sql('season')} AS year", "row_ord", "salary_cap") \
        .where("year IS NOT NULL")
    return first_rows(keyed, ["year"]).selectExpr("year", f"{money_value_sql('salary_cap')} AS salary_cap")


def league_by_year(league: DataFrame) -> DataFrame:
    """League team and win totals, one row per year."""
    return first_rows(season_table(league).select("year", "row_ord", "total_teams", "total_wins"), ["year"]) \
        .select("year", "total_teams", "total_wins")


def league_context_frame(caps: DataFrame, league: DataFrame) -> DataFrame:
    """One row per year found in either season table, with payroll and win price."""
    joined = caps_by_year(caps).join(league_by_year(league), "year", "full")
    return joined.selectExpr(
        "year", f"{season_label_sql('year')} AS season",
        "salary_cap", "cap_2022_dollars", "total_teams", "total_wins",
        f"{PAYROLL_SQL} AS league_payroll",
    ).selectExpr("*", f"{PRICE_SQL} AS win_share_price")


def league_context(spark: SparkSession, root: str) -> DataFrame:
    """Clean season table: cap, cap in 2022 dollars, teams, wins, payroll, win price."""
    t = Tables(spark, root)
    return league_context_frame(t.salary_caps, t.league_totals)


def cap_growth(spark: SparkSession, root: str) -> DataFrame:
    """Season-over-season growth of the cap, nominal and in 2022 dollars.

    The previous season is the latest earlier year that has a cap. The season
    table holds one row per season (a few dozen), so one ordered window over it
    is cheap.
    """
    ctx = league_context(spark, root).where("salary_cap IS NOT NULL")
    w = Window.orderBy("year")
    prev = ctx.select("year", "salary_cap", "cap_2022_dollars",
                      F.lag("year").over(w).alias("prev_year"),
                      F.lag("salary_cap").over(w).alias("prev_cap"),
                      F.lag("cap_2022_dollars").over(w).alias("prev_real"))
    return prev.selectExpr(
        "year", "salary_cap", "prev_year",
        "CASE WHEN prev_cap <> 0 THEN (try_divide(salary_cap, prev_cap) - 1) * 100 END AS growth_pct",
        "CASE WHEN prev_real <> 0 THEN (try_divide(cap_2022_dollars, prev_real) - 1) * 100 END AS real_growth_pct",
    )


def money_report(spark: SparkSession, root: str) -> DataFrame:
    """Cap, league payroll and win price in the service's long and short money texts."""
    ctx = league_context(spark, root)
    return ctx.selectExpr(
        "year",
        f"{money_long_sql('salary_cap')} AS salary_cap_long",
        f"{money_short_sql('salary_cap')} AS salary_cap_short",
        f"{money_long_sql('league_payroll')} AS payroll_long",
        f"{money_short_sql('league_payroll')} AS payroll_short",
        f"{money_long_sql('win_share_price')} AS price_long",
        f"{money_short_sql('win_share_price')} AS price_short",
    )
