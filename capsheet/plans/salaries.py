"""Salary rows: reading money, the first salary line, percentiles and data quality.

A player-season can have several salary lines; the first one (smallest
``row_ord``) counts and the others are dropped, never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.functions.money import money_value_sql, readable_money_sql
from capsheet.operators.rows import first_rows
from capsheet.plans.league import caps_by_year
from capsheet.sources.tables import Tables


def first_salary_frame(salaries: DataFrame) -> DataFrame:
    """One row per (year, player_id): the first salary line and its money value."""
    first = first_rows(salaries.select("year", "player_id", "row_ord", "salary"), ["year", "player_id"])
    return first.selectExpr("*", f"{money_value_sql('salary')} AS salary_amount")


def first_salary(spark: SparkSession, root: str) -> DataFrame:
    """The first salary line of every player-season, with its amount read as money."""
    return first_salary_frame(Tables(spark, root).player_salaries)


def normalize_money(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct salary row with its text read as money (unreadable gives 0.0)."""
    sal = Tables(spark, root).player_salaries
    distinct_rows = first_rows(sal.select("row_ord", "year", "player_id", "salary"), ["row_ord"])
    return distinct_rows.selectExpr("*", f"{money_value_sql('salary')} AS salary_amount")


def salary_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per season: rows, copied rows, players with several lines, unreadable and
    negative amounts.

    Copies are folded per ``row_ord`` first; every step is an aggregation that
    combines partially before it shuffles.
    """
    sal = Tables(spark, root).player_salaries
    per_row = sal.groupBy("year", "row_ord").agg(
        F.expr("count(1) AS copies"), F.expr("first(player_id) AS player_id"), F.expr("first(salary) AS salary"),
    ).selectExpr(
        "year", "player_id", "copies",
        f"NOT {readable_money_sql('salary')} AS unreadable",
        f"{money_value_sql('salary')} < 0 AS negative",
    )
    per_player = per_row.groupBy("year", "player_id").agg(
        F.expr("sum(copies) AS rows"), F.expr("count(1) AS lines"),
        F.expr("count_if(unreadable) AS unreadable"), F.expr("count_if(negative) AS negative"),
    )
    return per_player.groupBy("year").agg(
        F.expr("CAST(sum(rows) AS BIGINT) AS rows"),
        F.expr("CAST(sum(rows) - sum(lines) AS BIGINT) AS copy_rows"),
        F.expr("count_if(lines >= 2) AS multi_line_players"),
        F.expr("CAST(sum(unreadable) AS BIGINT) AS unreadable"),
        F.expr("CAST(sum(negative) AS BIGINT) AS negative"),
    )


def _season_salaries(spark: SparkSession, root: str) -> DataFrame:
    return first_salary_frame(Tables(spark, root).player_salaries) \
        .selectExpr("year", "player_id", "salary_amount AS salary")


def salary_percentiles_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Per season: count, min, exact 10th/50th/90th percentile and max of pay.

    The q-th percentile is the value at 1-based position ceil(q x n) in ascending
    order, which is what ``percentile_disc`` returns.
    """
    return _season_salaries(spark, root).groupBy("year").agg(
        F.expr("count(1) AS n"),
        F.expr("min(salary) AS min_salary"),
        F.expr("percentile_disc(0.1) WITHIN GROUP (ORDER BY salary) AS p10"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY salary) AS p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY salary) AS p90"),
        F.expr("max(salary) AS max_salary"),
    )


def approx_salary_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per season 10th/50th/90th pay percentiles from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges them, so
    memory does not grow with the season's size; ``accuracy`` 10000 bounds the rank
    error by n / 10000.
    """
    return _season_salaries(spark, root).groupBy("year").agg(
        F.expr(f"percentile_approx(salary, array(0.1D, 0.5D, 0.9D), {int(accuracy)}) AS q")
    ).selectExpr("year", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")


def salary_in_2022_dollars(spark: SparkSession, root: str) -> DataFrame:
    """Each player-season's pay in constant 2022 dollars and as a fraction of the cap."""
    t = Tables(spark, root)
    joined = first_salary_frame(t.player_salaries).join(caps_by_year(t.salary_caps), "year", "left")
    return joined.selectExpr(
        "year", "player_id", "salary_amount",
        "CASE WHEN salary_cap <> 0 THEN try_divide(salary_amount, salary_cap) END AS cap_fraction",
        "CASE WHEN salary_cap <> 0 THEN try_divide(salary_amount * cap_2022_dollars, salary_cap) END AS real_salary",
    )


def season_payroll_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per season, actual pay against the league payroll the scores assume.

    The price of a win uses teams x cap as the league's payroll. This sets it
    beside the sum of every player's first salary line that season (exact decimal
    sum), so a reader can see how far the assumption is from real pay.
    """
    from capsheet.plans.league import league_context_frame
    t = Tables(spark, root)
    paid = first_salary_frame(t.player_salaries).groupBy("year").agg(
        F.expr("count(1) AS players"),
        F.expr("CAST(sum(CAST(salary_amount AS DECIMAL(38, 6))) AS DOUBLE) AS actual_payroll"))
    ctx = league_context_frame(t.salary_caps, t.league_totals).select("year", "league_payroll")
    return paid.join(ctx, "year", "left").selectExpr(
        "year", "players", "actual_payroll", "league_payroll",
        "league_payroll - actual_payroll AS payroll_gap",
        "try_divide(actual_payroll, league_payroll) AS actual_share")
