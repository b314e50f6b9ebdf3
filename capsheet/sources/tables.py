"""Table access.

Each raw input is one table. Season-keyed tables carry ``year`` (and ``phase`` for
statistics) as columns, so a stored copy can be partitioned by them and a season
filter prunes whole folders. ``row_ord`` keeps each row's position in its source,
which decides the "first" and "last" rows of a player-season.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables. Declaring them skips schema inference (a
# footer-reading job per table) and fixes the types the jobs rely on.
SCHEMAS = {
    "player_salaries": "year INT, row_ord BIGINT, player_id STRING, salary STRING",
    "per_game_stats": (
        "year INT, phase STRING, row_ord BIGINT, player_id STRING, player_name STRING, age INT, "
        "team STRING, games INT, minutes DOUBLE, points DOUBLE, assists DOUBLE, rebounds DOUBLE, "
        "blocks DOUBLE, steals DOUBLE, fg_pct DOUBLE, fg3_pct DOUBLE"
    ),
    "advanced_stats": (
        "year INT, phase STRING, row_ord BIGINT, player_id STRING, player_name STRING, age INT, "
        "team STRING, games INT, minutes_total INT, per DOUBLE, ts_pct DOUBLE, trb_pct DOUBLE, "
        "ast_pct DOUBLE, win_shares DOUBLE, bpm DOUBLE, vorp DOUBLE"
    ),
    "salary_caps": "season STRING, row_ord BIGINT, salary_cap STRING, cap_2022_dollars STRING",
    "league_totals": "year INT, row_ord BIGINT, total_teams INT, total_wins INT",
    "roster_lines": "file_name STRING, line_no BIGINT, line STRING",
    "league_lines": "file_name STRING, line_no BIGINT, line STRING",
    "request_log": (
        "request_id BIGINT, received_at TIMESTAMP, logged_at TIMESTAMP, client_key STRING, "
        "route STRING, season STRING, player_id STRING, query_text STRING"
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored under ``root`` as ``{root}/{name}.{fmt}``.

    A folder of files, partitioned or not, is read the same way. Known tables are
    read with their declared schema.
    """
    reader = spark.read.format(fmt)
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.load(f"{root.rstrip('/')}/{name}.{fmt}")


@dataclass
class Tables:
    """Lazily opened raw tables under one folder."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._cache[name]


def scan_table(spark: SparkSession, table: str, *, path: str | None = None,
               jdbc_url: str | None = None, jdbc_options: Mapping[str, str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read one whole table from a file path or a JDBC database.

    For JDBC, pass ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``
    in ``jdbc_options`` so executors read ranges in parallel instead of one
    connection reading everything. Errors are raised, not swallowed.
    """
    if jdbc_url:
        reader = spark.read.format("jdbc").option("url", jdbc_url).option("dbtable", table)
        for key, value in (jdbc_options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    if path is None:
        raise ValueError("scan_table needs a path or a jdbc_url")
    return spark.read.format(fmt).load(path)


def scan_tables(spark: SparkSession, names: Iterable[tuple[str, str]], locate,
                skip_missing: bool = False) -> dict[tuple[str, str], DataFrame]:
    """Open many ``(schema, table)`` pairs; the result is keyed by the same pair.

    ``locate(schema, table)`` returns the keyword arguments of :func:`scan_table`
    (a ``path``, or a ``jdbc_url`` with options). Keys include the schema, so two
    schemas holding a table of the same name do not collide. With
    ``skip_missing`` a table that cannot be opened is left out instead of failing
    the whole extract.
    """
    frames: dict[tuple[str, str], DataFrame] = {}
    for schema, table in names:
        try:
            frames[(schema, table)] = scan_table(spark, table, **locate(schema, table))
        except Exception:
            if not skip_missing:
                raise
    return frames


def scan_seasons(stats: DataFrame, first_year: int, last_year: int, phase: str) -> DataFrame:
    """Rows of a statistics table for seasons ``first_year..last_year`` of one phase.

    Plain column filters, so they reach the Parquet scan (and prune ``year``/``phase``
    folders of a partitioned copy).
    """
    return stats.where(f"year BETWEEN {int(first_year)} AND {int(last_year)} AND phase = '{phase}'")
