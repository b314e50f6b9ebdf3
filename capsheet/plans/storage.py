"""Stored tables: season refresh with quarantine, the published scored contracts,
parsed rosters and the bulk extract.

All stores are Parquet folders partitioned by season ``year`` (statistics also by
``phase``), written with dynamic partition overwrite: a job replaces only the
seasons it produces, and rerunning it after a stop rewrites the same partitions
with the same rows, so nothing is doubled or left half-written.
"""

from __future__ import annotations

import hashlib
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.functions.text import trim_ws_sql
from capsheet.plans.contracts import SCORE_COLUMNS, scored_contracts
from capsheet.plans.roster import season_roster_frame, write_rosters, write_season_rosters
from capsheet.session import work_dir
from capsheet.sources.rosters import parse_roster_lines
from capsheet.sources.tables import Tables, scan_tables

FIRST_SEASON, LAST_SEASON = 1985, 2025
PHASES = ("reg_season", "playoffs")
SEASON_TABLES = ("player_salaries", "per_game_stats", "advanced_stats")
REQUIRED_COLUMNS = {
    "player_salaries": {"year", "row_ord", "player_id", "salary"},
    "per_game_stats": {"year", "phase", "row_ord", "player_id", "player_name", "age", "team"},
    "advanced_stats": {"year", "phase", "row_ord", "player_id", "team", "win_shares"},
}


def _tag(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def _has_data(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def _write_partitions(df: DataFrame, path: str, by: tuple[str, ...]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def _replace_seasons(df: DataFrame, path: str, by: tuple[str, ...], years: list[int | None]) -> None:
    """Store ``df`` in place of what is stored for ``years``, also where it has no row for one of them or for one of its phases."""
    _write_partitions(df, path, by)
    written = {tuple(r) for r in df.select(*by).distinct().collect()}
    for parts in set(product(years, *[PHASES] * (len(by) - 1))) - written:
        folder = "/".join([path, *(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in zip(by, parts))])
        if _has_data(df.sparkSession, folder):
            empty = df.limit(0).drop(*by)
            empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


# ---------------------------------------------------------------- season refresh

def failure_reason_sql(with_phase: bool) -> str:
    """First validation rule a raw row fails, or null."""
    phase = (f" WHEN phase IS NULL OR phase NOT IN ({', '.join(repr(p) for p in PHASES)}) THEN 'bad_phase'"
             if with_phase else "")
    return (f"CASE WHEN player_id IS NULL OR {trim_ws_sql('player_id')} = '' THEN 'missing_player_id' "
            f"WHEN year IS NULL OR year NOT BETWEEN {FIRST_SEASON} AND {LAST_SEASON} THEN 'bad_year' "
            f"WHEN row_ord IS NULL THEN 'missing_row_ord'{phase} END")


def refresh_season_tables_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Validate the raw salary, per-game and advanced rows, store passing rows once
    (copies folded) and failing rows with their reason, and report counts per
    source, year and phase as read.

    Stored tables go to ``out_dir/<source>`` partitioned by year (statistics also by
    phase); failing rows to ``out_dir/quarantine/<source>``. Only the seasons in
    the input are replaced. A source missing a required column is an error.
    """
    reports = []
    for source in SEASON_TABLES:
        # Read with the files' own schema: required columns are checked against
        # what is really stored, and extra columns are kept as they are.
        raw = spark.read.parquet(f"{root.rstrip('/')}/{source}.parquet")
        missing = REQUIRED_COLUMNS[source] - set(raw.columns)
        if missing:
            raise ValueError(f"{source} lacks required columns: {sorted(missing)}")
        with_phase = "phase" in raw.columns
        checked = raw.selectExpr("*", f"{failure_reason_sql(with_phase)} AS reason")
        by = ("year", "phase") if with_phase else ("year",)
        passing = checked.where("reason IS NULL").drop("reason")
        # Copies are told by their text, as grouping by the values themselves would turn -0.0 into 0.0.
        passing = passing.withColumn("_copy", F.expr("to_json(struct(*), map('ignoreNullFields', 'false'))")).dropDuplicates(["_copy"]).drop("_copy")
        years = [r[0] for r in raw.select("year").distinct().collect()]
        _replace_seasons(passing, f"{out_dir}/{source}", by, years)
        _replace_seasons(checked.where("reason IS NOT NULL"), f"{out_dir}/quarantine/{source}", ("year",), years)
        keys = list(by)
        read = checked.groupBy(*keys).agg(
            F.expr("count(1) AS rows_read"), F.expr("count_if(reason IS NOT NULL) AS rows_quarantined"))
        kept = passing.groupBy(*keys).agg(F.expr("count(1) AS rows_kept"))
        reports.append(read.join(kept, keys, "left").selectExpr(
            f"'{source}' AS source", "year", "phase" if with_phase else "CAST(NULL AS STRING) AS phase",
            "rows_read", "coalesce(rows_kept, 0) AS rows_kept", "rows_quarantined"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def refresh_season_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load every season's raw rows into clean stored tables, quarantining failures."""
    return refresh_season_tables_to(spark, root, work_dir(spark, "tables", f"seasons-{_tag(root)}"))


# ---------------------------------------------------------------- published scores

SCORE_SCHEMA = ("year INT, player_id STRING, player_name STRING, age INT, team STRING, salary DOUBLE, "
                "win_shares DOUBLE, salary_cap DOUBLE, total_teams INT, total_wins INT, "
                "league_payroll DOUBLE, win_share_price DOUBLE, salary_per_win_share DOUBLE, "
                "overpay_index DOUBLE, contract_value_rating DOUBLE, salary_adjusted DOUBLE")


def _season_digests(df: DataFrame) -> DataFrame:
    """Order-independent digest of each season's rows."""
    cols = ", ".join(c for c in SCORE_COLUMNS)
    return df.groupBy("year").agg(F.expr(f"sum(CAST(xxhash64({cols}) AS DECIMAL(38, 0))) AS digest"),
                                  F.expr("count(1) AS n"))


def stored_contracts_path(spark: SparkSession, root: str) -> str:
    return work_dir(spark, "tables", f"scored_contracts-{_tag(root)}")


def publish_scored_contracts_to(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Bring the stored scored contracts at ``path`` up to date with the inputs.

    Each season is compared by a digest of its rows; only seasons whose rows
    changed are rewritten (an upsert of rescored player-seasons plus removal of
    those no longer scorable), and a season that lost all its rows is replaced by
    an empty partition. The stored digests are the progress record: after a stop,
    a rerun skips the seasons already written and redoes the rest.
    """
    new = scored_contracts(Tables(spark, root)).select(*SCORE_COLUMNS)
    if _has_data(spark, path):
        old = spark.read.schema(SCORE_SCHEMA).parquet(path)
        diff = _season_digests(new).alias("n").join(_season_digests(old).alias("o"), "year", "full") \
            .where("n.digest IS NULL OR o.digest IS NULL OR n.digest <> o.digest OR n.n <> o.n") \
            .selectExpr("year", "n.n IS NULL AS vanished")
        changed = [(r["year"], r["vanished"]) for r in diff.collect()]
    else:
        changed = [(r["year"], False) for r in new.select("year").distinct().collect()]
    rewrite = [y for y, gone in changed if not gone]
    if rewrite:
        _write_partitions(new.where(F.col("year").isin(rewrite)), path, ("year",))
    for y in (y for y, gone in changed if gone):
        spark.createDataFrame([], SCORE_SCHEMA).drop("year").write.mode("overwrite").parquet(f"{path}/year={y}")
    return spark.read.schema(SCORE_SCHEMA).parquet(path).select(*SCORE_COLUMNS)


def publish_scored_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Keep the stored table of scored contracts current and return its rows."""
    return publish_scored_contracts_to(spark, root, stored_contracts_path(spark, root))


# ---------------------------------------------------------------- rosters

def store_rosters(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Parse the roster files, store them partitioned by year and return the stored rows of their seasons."""
    lines = parse_roster_lines(Tables(spark, root).roster_lines)
    write_rosters(lines, path)
    return spark.read.schema("line_no BIGINT, player_name STRING, player_id STRING, year INT").parquet(path) \
        .join(lines.select("year").distinct(), "year", "left_semi").select("year", "line_no", "player_name", "player_id")


def publish_season_rosters(spark: SparkSession, root: str, path: str) -> None:
    """Write each season's player picker list as one JSON array."""
    write_season_rosters(season_roster_frame(Tables(spark, root).per_game_stats), path)


# ---------------------------------------------------------------- bulk extract

# Where the service keeps each source table, by schema.
SOURCE_TABLES = (
    ("salary", "player_salaries"),
    ("per_game_stats", "per_game_stats"),
    ("advanced_stats", "advanced_stats"),
    ("salary", "salary_caps"),
    ("salary", "league_totals"),
)


def scan_tables_summary(spark: SparkSession, root: str) -> DataFrame:
    """Extract the source tables keyed by (schema, table) and summarize each one:
    its row count and number of columns."""
    def locate(schema: str, table: str) -> dict:
        return {"path": f"{root.rstrip('/')}/{table}.parquet"}

    frames = scan_tables(spark, SOURCE_TABLES, locate)
    parts = [
        df.agg(F.expr("count(1) AS rows")).selectExpr(
            f"'{schema}' AS schema_name", f"'{table}' AS table_name", "rows",
            f"{len(df.columns)} AS columns")
        for (schema, table), df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Parse the roster files, store them partitioned by season year and return the
    stored rows."""
    return store_rosters(spark, root, work_dir(spark, "tables", f"rosters-{_tag(root)}"))


def season_roster(spark: SparkSession, root: str) -> DataFrame:
    """Publish each season's player picker list as one JSON array and return the
    numbered roster rows."""
    publish_season_rosters(spark, root, work_dir(spark, "tables", f"picker-{_tag(root)}"))
    return season_roster_frame(Tables(spark, root).per_game_stats)
