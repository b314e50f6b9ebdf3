"""Player-seasons with the most alike statistics lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.operators.nearest import nearest_rows
from capsheet.operators.rows import first_rows
from capsheet.plans.contracts import KEY, REG
from capsheet.session import checkpoint_root
from capsheet.sources.tables import Tables

LINE = ["minutes", "points", "assists", "rebounds", "blocks", "steals"]


def described_lines(per_game: DataFrame) -> DataFrame:
    """``(id, year, player_id, x)``: each regular-season line in standard deviations of all lines. A column without spread
    is left out, and NaN counts as the column's mean."""
    lines = first_rows(per_game.where(f"phase = '{REG}'").select(*KEY, "row_ord", *LINE), KEY)
    means = lines.agg(*[F.expr(f"avg(nanvl({c}, NULL)) AS {c}_mean") for c in LINE])
    filled = lines.crossJoin(F.broadcast(means)).selectExpr(*KEY, *[f"nanvl({c}, {c}_mean) AS {c}" for c in LINE])
    spread = filled.agg(*[F.stddev_pop(c).alias(c) for c in LINE]).first()
    used = [f"{c} / {spread[c]!r}D" for c in LINE if spread[c]] or ["0D"]
    return filled.selectExpr("monotonically_increasing_id() AS id", *KEY, f"array({', '.join(used)}) AS x")


def similar_stat_lines(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every player-season, the ``k`` player-seasons of other players with the most alike lines. Distances are
    exact, and at most a tenth above the least possible."""
    checkpoint_root(spark)
    lines = described_lines(Tables(spark, root).per_game_stats).checkpoint()
    near = nearest_rows(lines.selectExpr("id", "player_id AS owner", "x"), k, slack=1.1)
    names = lines.select("id", *KEY)
    return near.join(names, "id").join(names.toDF("other", "other_year", "other_player_id"), "other") \
        .select(*KEY, "rank", "other_year", "other_player_id", "distance")
