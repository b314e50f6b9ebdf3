"""Season tables shipped as CSV files.

* Salary caps: ``Season,Salary Cap,2022 Dollars`` with quoted money such as
  ``"$3,710,000"``; the 2022-dollar column is blank for the latest seasons.
* League totals: ``Season,Total Wins,Total Teams``, keyed by season label.

Both are turned into the tables the jobs read: ``salary_caps`` keeps the label,
``league_totals`` is keyed by end year (parsed from the label the way the
service parses seasons). Rows are numbered in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsheet.functions.seasons import season_to_year_sql
from capsheet.functions.text import trim_ws_sql
from capsheet.operators.rows import first_rows

# The files' names and columns where they come as stored lines.
CAPS_FILE, TOTALS_FILE = "salary_caps.csv", "league_wins_teams.csv"

CAPS_CSV_SCHEMA = "season STRING, salary_cap STRING, cap_2022_dollars STRING"
LEAGUE_CSV_SCHEMA = "season STRING, total_wins INT, total_teams INT"


def _numbered(df: DataFrame) -> DataFrame:
    """Number rows in file order: by file, split offset, then position in the scan."""
    keyed = df.select("*", F.col("_metadata.file_name").alias("_file"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_pos"))
    w = Window.orderBy("_file", "_block", "_pos")
    return keyed.withColumn("row_ord", (F.row_number().over(w) - 1).cast("long")).drop("_file", "_block", "_pos")


def read_caps_csv(spark: SparkSession, path: str) -> DataFrame:
    """Salary caps from CSV as ``(season, row_ord, salary_cap, cap_2022_dollars)``;
    a blank 2022-dollar value becomes the empty string, as stored."""
    raw = spark.read.csv(path, header=True, schema=CAPS_CSV_SCHEMA, quote='"')
    return _numbered(raw).selectExpr("season", "row_ord", "salary_cap",
                                     "coalesce(cap_2022_dollars, '') AS cap_2022_dollars")


def parse_season_lines(lines: DataFrame, file_name: str, columns: list[str]) -> DataFrame:
    """One of the files from its stored lines: a row for each season's first line, with ``season``,
    ``row_ord`` (the line's number) and ``columns`` as trimmed text.

    Line 0 is a header. Quoted fields may hold commas. Blank lines and lines without a season are skipped.
    """
    fields = ", ".join(f"{c} STRING" for c in ["season", *columns])
    options = "map('escape', '\"', 'ignoreLeadingWhiteSpace', 'true', 'ignoreTrailingWhiteSpace', 'true')"
    parsed = lines.where(f"file_name = '{file_name}' AND line_no != 0").selectExpr(
        "line_no AS row_ord", f"from_csv({trim_ws_sql('line')}, '{fields}', {options}) AS f")
    named = parsed.selectExpr("row_ord", *[f"{trim_ws_sql(f'f.{c}')} AS {c}" for c in ["season", *columns]]).where("season != ''")
    return first_rows(named.select("season", "row_ord", *columns), ["season"])


def read_league_csv(spark: SparkSession, path: str) -> DataFrame:
    """League totals from CSV as ``(year, row_ord, total_teams, total_wins)``."""
    raw = spark.read.csv(path, header=True, schema=LEAGUE_CSV_SCHEMA)
    return _numbered(raw).selectExpr(f"{season_to_year_sql('season')} AS year", "row_ord",
                                     "total_teams", "total_wins")
