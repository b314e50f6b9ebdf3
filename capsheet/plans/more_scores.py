"""Scores beyond the service's own: salary lines that it ignores, seasons without league totals,
and requests that it refuses for their spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsheet.functions.seasons import season_to_year_sql
from capsheet.functions.text import trim_ws_sql
from capsheet.operators.joins import salted_join
from capsheet.plans.contracts import KEY, REG, score_players, scored_contracts
from capsheet.plans.league import caps_by_label, league_by_year
from capsheet.plans.requests import score_requests_frame
from capsheet.plans.sql_functions import register_functions
from capsheet.plans.stats import SUMMARY_LABEL
from capsheet.sources.tables import Tables


def score_salary_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every salary line of a scored player-season with the scores it would give, also where an earlier line counts."""
    register_functions(spark)
    t = Tables(spark, root)
    lines = t.player_salaries.dropDuplicates(["row_ord"])
    scores = scored_contracts(t).select(*KEY, "win_shares", "win_share_price")
    priced = lines.withColumn("first", F.min("row_ord").over(Window.partitionBy(*KEY))).join(scores, KEY) \
        .selectExpr("*", "money_value(salary) AS salary_amount") \
        .selectExpr("*", "salary_per_win_share(salary_amount, win_shares) AS salary_per_win_share") \
        .selectExpr("*", "overpay_index(salary_per_win_share, win_share_price) AS overpay_index")
    return priced.selectExpr("row_ord", *KEY, "salary_amount", "row_ord = first AS counted", "salary_per_win_share", "overpay_index",
                             "contract_rating(overpay_index) AS contract_value_rating", "adjusted_salary(salary_amount, overpay_index) AS salary_adjusted")


def totals_from_games(per_game: DataFrame) -> DataFrame:
    """League totals by year from the games played: a team's games are the most that any of its players has, and
    half of all games are wins."""
    teams = per_game.where(f"phase = '{REG}' AND NOT team RLIKE r'{SUMMARY_LABEL}'").groupBy("year", "team").agg(F.max("games").alias("games"))
    return teams.groupBy("year").agg(F.expr("CAST(count(1) AS INT) AS total_teams"), F.expr("sum(games) / 2 AS total_wins"))


def scores_without_league_totals(spark: SparkSession, root: str) -> DataFrame:
    """Contracts of seasons that have no league totals, such as the one being played, scored by the games played so far."""
    t = Tables(spark, root)
    context = caps_by_label(t.salary_caps).join(totals_from_games(t.per_game_stats), "year") \
        .join(league_by_year(t.league_totals), "year", "left_anti").where("salary_cap != 0 AND total_wins > 0")
    return score_players(t, context).select(*KEY, "salary", "win_shares", "total_teams", "total_wins", "win_share_price",
                                            "overpay_index", "contract_value_rating", "salary_adjusted")


def repaired_requests(spark: SparkSession, root: str) -> DataFrame:
    """Refused contract requests that can be answered once their season and player id are tidied."""
    t = Tables(spark, root)
    refused = score_requests_frame(t).where("reason IN ('bad_season', 'not_scored')").selectExpr(
        "request_id", "season", "player_id AS asked", "reason", f"{season_to_year_sql('season')} AS year", f"lower({trim_ws_sql('player_id')}) AS player_id")
    answers = scored_contracts(t).select(*KEY, "overpay_index", "contract_value_rating")
    return salted_join(refused, answers, KEY, "inner", spread_by=F.col("request_id")).selectExpr(
        "request_id", "season", "asked AS player_id", "reason", "year AS repaired_year", "player_id AS repaired_player_id", "overpay_index", "contract_value_rating")
