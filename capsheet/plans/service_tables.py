"""The tables that the service reads: written under its schemas and names, and loaded from
the league's files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.functions.money import money_value_sql
from capsheet.functions.seasons import season_to_year_sql
from capsheet.plans.storage import _tag
from capsheet.session import work_dir
from capsheet.sources.season_files import CAPS_FILE, TOTALS_FILE, parse_season_lines
from capsheet.sources.tables import Tables
from capsheet.sources.versions import current_version, make_current, new_version

# By input table, the schema it goes to and the expression that names each row's table there.
SEASON_TABLES = {
    "player_salaries": ("salary", "concat(year, '_player_salaries')"),
    "per_game_stats": ("per_game_stats", "concat(year, '_', phase, '_stats')"),
    "advanced_stats": ("advanced_stats", "concat(year, '_', phase, '_stats')"),
}
LEAGUE_TABLES = {"salary_caps": ("salary", "salary_caps"), "league_totals": ("salary", "league_wins_teams")}


def publish_service_tables_to(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Write every table under its schema and name, in place of all that ``store`` held before, and count what is
    stored. Rows keep all their columns."""
    version = new_version(store)
    read = lambda name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    for name, (schema, table) in SEASON_TABLES.items():
        # One write for all seasons, with the rows of a table brought together first.
        read(name).withColumn("table_name", F.expr(table)).hint("rebalance", "table_name") \
            .write.partitionBy("table_name").parquet(f"{version}/{schema}/{name}")
    for name, (schema, table) in LEAGUE_TABLES.items():
        read(name).write.parquet(f"{version}/{schema}/{name}/table_name={table}")
    make_current(spark, store, version)
    return stored_service_tables(spark, store)


def stored_service_tables(spark: SparkSession, store: str) -> DataFrame:
    """Every table in ``store`` with its rows and, for players' tables, its players."""
    version = current_version(spark, store)
    players, count = "player_id STRING, table_name STRING", ["count(1) AS rows_stored", "count(DISTINCT player_id) AS players"]
    parts = [spark.read.schema(players).parquet(f"{version}/{schema}/{name}").groupBy("table_name").agg(*map(F.expr, count))
             .selectExpr(f"'{schema}' AS schema_name", "*") for name, (schema, _) in SEASON_TABLES.items()]
    parts += [spark.read.parquet(f"{version}/{schema}/{name}").agg(F.expr(count[0]))
              .selectExpr(f"'{schema}' AS schema_name", f"'{table}' AS table_name", "rows_stored", "CAST(NULL AS BIGINT) AS players")
              for name, (schema, table) in LEAGUE_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def read_service_table(spark: SparkSession, store: str, schema: str, table: str) -> DataFrame:
    """One stored table, such as ``salary`` and ``2024_player_salaries``, with its columns as they were."""
    version = current_version(spark, store)
    return spark.read.parquet(f"{version}/{schema}/*/table_name={table}")


def publish_service_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the service's tables anew and count what is stored."""
    return publish_service_tables_to(spark, root, work_dir(spark, "tables", f"service-{_tag(root)}"))


def ingest_league_files_to(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Load the league's two files into stored tables ``salary_caps`` and ``league_totals``, which scoring reads like any
    others (``current_version`` names their folder), and return their numbers by season."""
    version = new_version(store)
    parse_season_lines(lines, CAPS_FILE, ["salary_cap", "cap_2022_dollars"]).write.parquet(f"{version}/salary_caps.parquet")
    parse_season_lines(lines, TOTALS_FILE, ["total_wins", "total_teams"]).selectExpr(
        "season", f"{season_to_year_sql('season')} AS year", "row_ord", "try_cast(total_teams AS INT) AS total_teams",
        "try_cast(total_wins AS INT) AS total_wins").write.parquet(f"{version}/league_totals.parquet")
    make_current(spark, store, version)
    caps, totals = (spark.read.parquet(f"{version}/{name}.parquet").drop("row_ord", "year") for name in ("salary_caps", "league_totals"))
    return caps.selectExpr("season", f"{money_value_sql('salary_cap')} AS salary_cap",
                           f"IF(cap_2022_dollars != '', {money_value_sql('cap_2022_dollars')}, NULL) AS cap_2022_dollars") \
        .join(totals, "season", "full").selectExpr("season", f"{season_to_year_sql('season')} AS year", "salary_cap", "cap_2022_dollars", "total_wins", "total_teams")


def ingest_league_files(spark: SparkSession, root: str) -> DataFrame:
    """Salary caps and league totals by season, loaded from the league's files."""
    return ingest_league_files_to(spark, Tables(spark, root).league_lines, work_dir(spark, "tables", f"league-{_tag(root)}"))
