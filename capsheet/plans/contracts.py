"""Contract scoring: every regular-season player-season against the league's
price of a win.

Formulas, per player-season:

* salary per win share = salary / win shares, or 0 unless win shares > 0
* overpay index = r(salary per win share / price of a win); above 1 is overpaid
* rating (0-5) = 0 at index 0, 5 up to index 1, then a straight line down to 0 at
  index 10, rounded: r(max(0, 5 x (1 - (index - 1) / 9)))
* adjusted salary = (1 / index) x salary, the pay that would make the index 1; 0
  at index 0

``r`` rounds the exact double to two places (see ``functions.numbers``). Later
steps use the rounded index.

Plan shape: each of the three player tables is reduced to one row per
(year, player_id) by a partial-then-final aggregation, which hash-partitions all
three on the same key, so the joins between them need no further shuffle. They are
merged, as a broadcast would first gather a whole player table in the driver. The
season table is a few dozen rows and is broadcast by Spark's size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.functions.money import money_long_sql, money_short_sql, money_value_sql
from capsheet.functions.numbers import fixed_sql, round2_sql
from capsheet.functions.seasons import season_label_sql
from capsheet.operators.rows import collapse_traded, first_rows
from capsheet.plans.league import PAYROLL_SQL, PRICE_SQL, caps_by_label, league_by_year, season_table
from capsheet.sources.tables import Tables

KEY = ["year", "player_id"]
REG = "reg_season"

# Index ceiling of the rating line: an index of 10 or more rates 0.
MAX_OVERPAY_INDEX = 10.0

SCORE_COLUMNS = [
    "year", "player_id", "player_name", "age", "team", "salary", "win_shares", "salary_cap",
    "total_teams", "total_wins", "league_payroll", "win_share_price", "salary_per_win_share",
    "overpay_index", "contract_value_rating", "salary_adjusted",
]


# ---------------------------------------------------------------- formulas

def salary_per_win_share_sql(salary: str = "salary", win_shares: str = "win_shares") -> str:
    """Salary over win shares; 0.0 for zero, negative, null or NaN win shares."""
    return (f"CASE WHEN {win_shares} > 0 AND NOT isnan({win_shares}) "
            f"THEN try_divide({salary}, {win_shares}) ELSE 0.0D END")


def overpay_index_sql(cost: str = "salary_per_win_share", price: str = "win_share_price") -> str:
    """Cost per win share over the league price, rounded to two places."""
    return round2_sql(f"try_divide({cost}, {price})")


def contract_rating_sql(index: str = "overpay_index", max_index: float = MAX_OVERPAY_INDEX) -> str:
    """0 at index 0; 5 up to index 1; then linear down to 0 at ``max_index``."""
    span = max(max_index, 1.1) - 1.0
    line = f"5.0D * (1.0D - ({index} - 1.0D) / {span!r}D)"
    return (f"CASE WHEN {index} = 0 THEN 0.0D WHEN {index} <= 1 THEN 5.0D "
            f"ELSE {round2_sql(f'greatest(0.0D, {line})')} END")


def adjusted_salary_sql(salary: str = "salary", index: str = "overpay_index") -> str:
    """(1 / index) x salary; 0.0 at index 0."""
    return f"CASE WHEN {index} <> 0 THEN try_divide(1.0D, {index}) * {salary} ELSE 0.0D END"


def with_scores(df: DataFrame, salary: str = "salary", win_shares: str = "win_shares") -> DataFrame:
    """Add payroll, win price, cost per win share, index, rating and adjusted pay
    to rows carrying salary, win shares, cap, teams and wins."""
    return (
        df.selectExpr("*", f"{PAYROLL_SQL} AS league_payroll")
        .selectExpr("*", f"{PRICE_SQL} AS win_share_price",
                    f"{salary_per_win_share_sql(salary, win_shares)} AS salary_per_win_share")
        .selectExpr("*", f"{overpay_index_sql()} AS overpay_index")
        .selectExpr("*", f"{contract_rating_sql()} AS contract_value_rating",
                    f"{adjusted_salary_sql(salary)} AS salary_adjusted")
    )


# ---------------------------------------------------------------- inputs

def season_salaries(salaries: DataFrame) -> DataFrame:
    """(year, player_id, salary, salary_text): the first salary line, read as money."""
    first = first_rows(salaries.select("year", "player_id", "row_ord", "salary"), KEY)
    return first.selectExpr(*KEY, f"{money_value_sql('salary')} AS salary", "salary AS salary_text")


def season_per_game(per_game: DataFrame) -> DataFrame:
    """Regular-season per-game rows collapsed to one per player-season."""
    return collapse_traded(per_game.where(f"phase = '{REG}'").drop("phase"), KEY)


def season_advanced(advanced: DataFrame) -> DataFrame:
    """Regular-season advanced rows collapsed to one per player-season."""
    return collapse_traded(advanced.where(f"phase = '{REG}'").drop("phase"), KEY)


def season_context(caps: DataFrame, league: DataFrame) -> DataFrame:
    """Cap (matched by exact season label) and league totals per year, only for
    seasons with nonzero teams, wins and cap."""
    return caps_by_label(caps).join(league_by_year(league), "year", "inner") \
        .where("total_teams <> 0 AND total_wins <> 0 AND salary_cap <> 0")


# ---------------------------------------------------------------- scoring

def score_players(t: Tables, context: DataFrame) -> DataFrame:
    """Regular-season player-seasons that have a salary, a per-game and an advanced row, scored in the
    seasons of ``context`` (cap, teams and wins by year)."""
    sal = season_salaries(t.player_salaries).drop("salary_text")
    pg = season_per_game(t.per_game_stats.select("year", "phase", "player_id", "row_ord",
                                                 "player_name", "age", "team")) \
        .select(*KEY, "player_name", "age", "team")
    adv = first_rows(t.advanced_stats.where(f"phase = '{REG}'").select(*KEY, "row_ord", "win_shares"), KEY) \
        .drop("row_ord")
    return with_scores(sal.join(pg.hint("merge"), KEY).join(adv.hint("merge"), KEY).join(context, "year")).select(*SCORE_COLUMNS)


def scored_contracts(t: Tables) -> DataFrame:
    """All scorable regular-season player-seasons with their scores.

    A player-season is scored when it has a salary row, a per-game row, an
    advanced row, a cap row and a league row, with teams, wins and cap nonzero.
    """
    return score_players(t, season_context(t.salary_caps, t.league_totals))


def score_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Score every regular-season player-season: cost per win share, overpay index,
    rating and adjusted salary."""
    return scored_contracts(Tables(spark, root))


# Reasons a player-season cannot be scored, in the order they are checked.
REASONS = ["no_salary", "no_per_game", "no_advanced", "no_cap", "no_league", "zero_league"]


def contract_candidates(t: Tables) -> DataFrame:
    """Every (year, player_id) in salaries or regular-season statistics, with the
    first reason it cannot be scored (null when it can)."""
    sal = t.player_salaries.select(*KEY).distinct().selectExpr("*", "true AS has_salary")
    pg = t.per_game_stats.where(f"phase = '{REG}'").select(*KEY).distinct().selectExpr("*", "true AS has_pg")
    adv = t.advanced_stats.where(f"phase = '{REG}'").select(*KEY).distinct().selectExpr("*", "true AS has_adv")
    caps = caps_by_label(t.salary_caps).selectExpr("*", "true AS has_cap")
    league = league_by_year(t.league_totals).selectExpr("*", "true AS has_league")
    full = sal.join(pg, KEY, "full").join(adv, KEY, "full").join(caps, "year", "left").join(league, "year", "left")
    return full.selectExpr(*KEY, """CASE
        WHEN has_salary IS NULL THEN 'no_salary'
        WHEN has_pg IS NULL THEN 'no_per_game'
        WHEN has_adv IS NULL THEN 'no_advanced'
        WHEN has_cap IS NULL THEN 'no_cap'
        WHEN has_league IS NULL THEN 'no_league'
        WHEN total_teams = 0 OR total_wins = 0 OR salary_cap = 0 THEN 'zero_league'
      END AS reason""")


def unscorable_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Every regular-season player-season that cannot be scored, with the first reason."""
    return contract_candidates(Tables(spark, root)).where("reason IS NOT NULL")


def season_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per season: candidates, scored, and the unscorable ones by reason."""
    return contract_candidates(Tables(spark, root)).groupBy("year").agg(
        F.expr("count(1) AS candidates"),
        F.expr("count_if(reason IS NULL) AS scored"),
        F.expr("count_if(reason = 'no_salary') AS no_salary"),
        F.expr("count_if(reason = 'no_per_game') AS no_per_game"),
        F.expr("count_if(reason = 'no_advanced') AS no_advanced"),
        F.expr("count_if(reason IN ('no_cap', 'no_league', 'zero_league')) AS no_league_data"),
    )


# ---------------------------------------------------------------- display

RATING_OUT_OF_TEN_SQL = "CAST(contract_value_rating * 2 AS INT)"


def scaled_rating(spark: SparkSession, root: str) -> DataFrame:
    """Every scored contract's rating out of ten (truncated: 4.99 gives 9/10) and in stars."""
    return score_contracts(spark, root).selectExpr(
        *KEY, "contract_value_rating",
        f"format_string('%d/10', {RATING_OUT_OF_TEN_SQL}) AS rating_scaled",
        f"{RATING_OUT_OF_TEN_SQL} / 2.0D AS stars",
    )


def pay_change_sql(old: str = "salary", new_unrounded: str = "salary_adjusted") -> str:
    """Signed change from ``old`` to ``new`` (rounded to cents first) as ``+12.34%``;
    ``0%`` when ``old`` is 0."""
    d = f"(try_divide({round2_sql(new_unrounded)} - {old}, abs({old})) * 100)"
    return (f"CASE WHEN {old} = 0 THEN '0%' ELSE concat(CASE WHEN {d} >= 0 THEN '+' ELSE '-' END, "
            f"{fixed_sql(f'abs({d})', 2)}, '%') END")


def salary_change_pct(spark: SparkSession, root: str) -> DataFrame:
    """Signed percentage change from actual to performance-adjusted salary, as shown."""
    return score_contracts(spark, root).selectExpr(
        *KEY, "salary", "salary_adjusted", f"{pay_change_sql()} AS salary_adjusted_pct")


def analyze_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The service's full analysis record for every scored player-season.

    Numbers, display money strings (the stored salary and cap texts unchanged),
    the rating out of ten, the pay change text and both collapsed statistics rows
    nested as structs.
    """
    t = Tables(spark, root)
    sal = season_salaries(t.player_salaries)
    pg = season_per_game(t.per_game_stats)
    adv = season_advanced(t.advanced_stats)
    pg_cols = [c for c in pg.columns if c not in ("original_team", "n_rows")]
    adv_cols = [c for c in adv.columns if c not in ("original_team", "n_rows")]
    pg_struct = pg.selectExpr(*KEY, "player_name", "age", "team", f"struct({', '.join(pg_cols)}) AS pergame_stats")
    adv_struct = adv.selectExpr(*KEY, "win_shares", f"struct({', '.join(adv_cols)}) AS adv_stats")
    caps_text = first_rows(season_table(t.salary_caps).select("season", "row_ord", "salary_cap"), ["season"]) \
        .selectExpr("season", "salary_cap AS salary_cap_text")
    joined = (sal.join(pg_struct.hint("merge"), KEY).join(adv_struct.hint("merge"), KEY)
              .join(season_context(t.salary_caps, t.league_totals), "year")
              .selectExpr("*", f"{season_label_sql('year')} AS season")
              .join(caps_text, "season", "left"))
    return with_scores(joined).selectExpr(
        "player_name", "player_id", "age", "team", "season", "year",
        "salary_text AS salary", f"{money_short_sql('salary')} AS salary_short",
        "win_shares",
        "salary_cap_text AS salary_cap", f"{money_short_sql('salary_cap')} AS salary_cap_short",
        "total_teams", "total_wins",
        f"{money_long_sql('league_payroll')} AS nba_payroll",
        f"{money_short_sql('league_payroll')} AS nba_payroll_short",
        f"{money_long_sql('win_share_price')} AS nba_avg_salary_per_ws",
        f"{money_short_sql('win_share_price')} AS nba_avg_salary_per_ws_short",
        f"{money_long_sql('salary_per_win_share')} AS player_salary_per_ws",
        f"{money_short_sql('salary_per_win_share')} AS player_salary_per_ws_short",
        "overpay_index", "contract_value_rating",
        f"format_string('%d/10', {RATING_OUT_OF_TEN_SQL}) AS contract_value_rating_scaled",
        f"{money_long_sql('salary_adjusted')} AS salary_adjusted",
        f"{money_short_sql('salary_adjusted')} AS salary_adjusted_short",
        f"{pay_change_sql()} AS salary_adjusted_pct",
        "pergame_stats", "adv_stats",
    )


def analyze_contract(spark: SparkSession, root: str, season: str, player_id: str) -> DataFrame:
    """The analysis record of one player and season, matched exactly (the service's
    single request). The filter is on the grouping keys of every per-player
    aggregation, so Catalyst pushes it down to the Parquet scans and only that
    player's rows of that season are read. A malformed season gives no rows."""
    from capsheet.functions.seasons import strict_season_year_sql
    from capsheet.functions.text import sql_string
    year = spark.range(1).selectExpr(f"{strict_season_year_sql(sql_string(season))} AS y").first()["y"]
    if year is None or not player_id:
        return analyze_contracts(spark, root).where("false")
    return analyze_contracts(spark, root).where(f"year = {int(year)} AND player_id = {sql_string(player_id)}")
