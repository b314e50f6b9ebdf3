"""Rosters, the player picker and name search.

Name search is a substring test. Matching every search against every roster
name would compare all pairs; instead each roster name is expanded into its
distinct lower-cased substrings (a name of n characters has at most n(n+1)/2),
and a search matches a name exactly when its lower-cased text equals one of them.
That turns the search into an equi-join on (year, text), which Spark can
hash-partition like any other join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsheet.functions.seasons import strict_season_year_sql
from capsheet.functions.text import contains_ci_sql, highlight_first_sql, sql_string
from capsheet.operators.ranking import top_k
from capsheet.plans.contracts import REG
from capsheet.sources.rosters import parse_roster_lines
from capsheet.sources.tables import Tables

# Roster files exist for the seasons ending 2016 to 2025; the picker offers
# suggestions for the seasons 2016-17 to 2024-25.
ROSTER_YEARS = (2016, 2025)
SUGGEST_YEARS = (2017, 2025)


def ingest_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Parse the roster files into one row per named player line."""
    return parse_roster_lines(Tables(spark, root).roster_lines)


def write_rosters(rosters: DataFrame, path: str) -> None:
    """Store parsed rosters partitioned by season year, replacing only the seasons
    present."""
    (rosters.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def season_roster_frame(per_game: DataFrame) -> DataFrame:
    """Distinct (year, player_id, player_name) of regular-season rows, numbered by
    name in code-point order, then id. The window holds one season's distinct
    players."""
    players = per_game.where(f"phase = '{REG}'").select("year", "player_id", "player_name").distinct()
    w = Window.partitionBy("year").orderBy("player_name", "player_id")
    return players.select("year", F.row_number().over(w).alias("position"), "player_id", "player_name")


def season_roster(spark: SparkSession, root: str) -> DataFrame:
    """Each season's distinct players sorted by name, as the player picker lists them."""
    return season_roster_frame(Tables(spark, root).per_game_stats)


def write_season_rosters(roster: DataFrame, path: str) -> None:
    """Write one JSON array of {player_id, player_name} per season, in position order,
    as ``year=<year>/part-*.txt``, replacing only the seasons written."""
    docs = roster.groupBy("year").agg(
        F.sort_array(F.collect_list(F.struct("position", "player_id", "player_name"))).alias("rows")
    ).select(
        "year",
        F.to_json(F.transform("rows", lambda r: F.struct(r["player_id"].alias("player_id"),
                                                          r["player_name"].alias("player_name"))),
                  {"ignoreNullFields": "false"}).alias("value"),
    )
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").text(path))


def search_players_frame(roster: DataFrame, q: str) -> DataFrame:
    """Roster rows whose name contains ``q`` ignoring case, with the first match
    wrapped in ``<strong>``. An empty ``q`` matches nothing."""
    query = sql_string(q)
    if q == "":
        return roster.selectExpr("year", "player_id", "player_name", "CAST(NULL AS STRING) AS highlighted") \
            .where("false")
    return roster.where(contains_ci_sql("player_name", query)).selectExpr(
        "year", "player_id", "player_name", f"{highlight_first_sql('player_name', query)} AS highlighted")


def search_players(spark: SparkSession, root: str, q: str = "an") -> DataFrame:
    """Every season's players whose name contains ``q``, with the match marked."""
    return search_players_frame(season_roster(spark, root), q)


def name_substrings(names: DataFrame) -> DataFrame:
    """Every distinct lower-cased substring of each roster name, as ``(year, line_no,
    needle)``."""
    subs = ("array_distinct(flatten(transform(sequence(1, char_length(lower(player_name))), i -> "
            "transform(sequence(i, char_length(lower(player_name))), j -> "
            "substring(lower(player_name), i, j - i + 1)))))")
    return names.where("char_length(player_name) > 0").selectExpr("year", "line_no", f"explode({subs}) AS needle")


def roster_searches(request_log: DataFrame) -> DataFrame:
    """Distinct (season, query_text) typed in the page, with the roster year the
    season maps to (null when it maps to none)."""
    lo, hi = SUGGEST_YEARS
    s = request_log.where("route = 'autocomplete' AND query_text IS NOT NULL").select("season", "query_text").distinct()
    y = strict_season_year_sql("season")
    return s.selectExpr("*", f"CASE WHEN {y} BETWEEN {lo} AND {hi} THEN {y} END AS year")


def suggest_players_frame(searches: DataFrame, rosters: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` roster names (file order) of the search's season containing the
    typed text; an empty text matches every name."""
    names = rosters.select("year", "line_no", "player_name")
    s = searches.where("year IS NOT NULL").selectExpr("*", "lower(query_text) AS needle")
    subs = name_substrings(names)
    # Spark takes the substrings to be as small as the names, and would gather them in the driver to broadcast them.
    hits = s.where("needle <> ''").join(subs.hint("merge"), ["year", "needle"]).select("season", "query_text", "year", "line_no")
    everyone = s.where("needle = ''").join(names.select("year", "line_no"), "year") \
        .select("season", "query_text", "year", "line_no")
    matched = hits.unionByName(everyone)
    first = top_k(matched, ["season", "query_text"], [F.col("line_no").asc()], k, rank_col="position")
    # Nor do the names themselves, which grow with the rosters, go through the driver.
    return first.join(names.hint("merge"), ["year", "line_no"]).select("season", "query_text", "position", "player_name", "line_no")


def suggest_players(spark: SparkSession, root: str) -> DataFrame:
    """For every name search typed in the page, the first ten roster names of that
    season containing the typed text, in file order."""
    t = Tables(spark, root)
    return suggest_players_frame(roster_searches(t.request_log), parse_roster_lines(t.roster_lines))


def search_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the share of distinct typed searches that found any roster name."""
    t = Tables(spark, root)
    searches = roster_searches(t.request_log).where("year IS NOT NULL")
    found = suggest_players_frame(searches, parse_roster_lines(t.roster_lines), k=1) \
        .select("season", "query_text").distinct().selectExpr("*", "1 AS hit")
    # As many searches as the log has different ones: too many to be gathered in the driver and broadcast.
    j = searches.join(found.hint("merge"), ["season", "query_text"], "left")
    return j.groupBy("season").agg(F.expr("count(1) AS searches"), F.expr("count(hit) AS matched")) \
        .selectExpr("*", "matched / searches AS match_rate")


def roster_stats_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """For seasons with roster files, players in the roster without regular-season
    statistics (``roster_only``) and the reverse (``stats_only``)."""
    t = Tables(spark, root)
    lo, hi = ROSTER_YEARS
    roster = parse_roster_lines(t.roster_lines).where(f"player_id IS NOT NULL AND year BETWEEN {lo} AND {hi}") \
        .select("year", "player_id").distinct().selectExpr("*", "true AS in_roster")
    stats = t.per_game_stats.where(f"phase = '{REG}' AND year BETWEEN {lo} AND {hi}") \
        .select("year", "player_id").distinct().selectExpr("*", "true AS in_stats")
    j = roster.join(stats, ["year", "player_id"], "full")
    return j.where("in_roster IS NULL OR in_stats IS NULL").selectExpr(
        "year", "player_id", "CASE WHEN in_stats IS NULL THEN 'roster_only' ELSE 'stats_only' END AS side")
