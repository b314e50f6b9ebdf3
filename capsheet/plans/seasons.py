"""Parts of a season against the whole of it: playoffs beside the regular season, and
traded players scored on one team's share of their season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.operators.rows import first_rows
from capsheet.plans.contracts import KEY, REG, scored_contracts, with_scores
from capsheet.plans.stats import SUMMARY_LABEL
from capsheet.sources.tables import Tables

PER_48_SQL = "CASE WHEN minutes_total > 0 AND NOT isnan(win_shares) THEN win_shares * 48 / minutes_total END"


def playoff_performance(spark: SparkSession, root: str) -> DataFrame:
    """Every playoff player's win shares per 48 minutes beside those of their own regular
    season, with what their contract was worth (null where it isn't scored)."""
    t = Tables(spark, root)
    first = first_rows(t.advanced_stats.select(*KEY, "phase", "row_ord", "win_shares", "minutes_total"), [*KEY, "phase"])
    regular = first.where(f"phase = '{REG}'").selectExpr(*KEY, f"{PER_48_SQL} AS reg_season_per_48")
    playoffs = first.where("phase = 'playoffs'").selectExpr(*KEY, "minutes_total AS playoff_minutes", f"{PER_48_SQL} AS playoffs_per_48")
    scores = scored_contracts(t).select(*KEY, "overpay_index", "contract_value_rating")
    return playoffs.join(regular, KEY).join(scores, KEY, "left").selectExpr(
        *KEY, "playoff_minutes", "reg_season_per_48", "playoffs_per_48", "playoffs_per_48 - reg_season_per_48 AS change",
        "overpay_index", "contract_value_rating")


def partial_season_scores(spark: SparkSession, root: str) -> DataFrame:
    """Traded players whose contract was scored on the win shares of their first team alone,
    scored again on the whole season's: those of the summary row, or else the teams' sum."""
    t = Tables(spark, root)
    stints = t.advanced_stats.where(f"phase = '{REG}'").select(*KEY, "row_ord", "team", "win_shares").dropDuplicates([*KEY, "row_ord"]) \
        .selectExpr("*", f"coalesce(team RLIKE r'{SUMMARY_LABEL}', false) AS summary")
    seasons = stints.groupBy(*KEY).agg(
        *map(F.expr, ["count(1) AS n", "min_by(summary, row_ord) AS whole", "min_by(struct(win_shares), row_ord) FILTER (WHERE summary) AS total",
                      "round(sum(win_shares) FILTER (WHERE NOT isnan(win_shares)), 1) AS added"])) \
        .where("n > 1 AND NOT whole").selectExpr(*KEY, "IF(total IS NULL, added, total.win_shares) AS season_win_shares")
    scored = scored_contracts(t).selectExpr(*KEY, "salary", "salary_cap", "total_teams", "total_wins", "win_shares",
                                            "overpay_index AS scored_index", "contract_value_rating AS scored_rating")
    return with_scores(scored.join(seasons, KEY), win_shares="season_win_shares").selectExpr(
        *KEY, "win_shares", "scored_index AS overpay_index", "scored_rating AS contract_value_rating",
        "season_win_shares", "overpay_index AS season_overpay_index", "contract_value_rating AS season_rating")
