"""Reports over scored contracts: leaders, outliers, team totals, distributions,
careers and trends.

Per-season and per-team statistics are computed with ``groupBy`` (partial
aggregation before the shuffle) and joined back; the aggregated side holds one
row per season or team-season, so Spark's size check broadcasts it and a large
team or season never lands whole in one task. Top-k lists use ``row_number() <= k``,
which Spark limits per input partition before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsheet.functions.numbers import round2_sql
from capsheet.functions.seasons import season_label_sql
from capsheet.operators.ranking import top_k
from capsheet.operators.rows import first_rows
from capsheet.plans.contracts import KEY, REG, contract_rating_sql, score_contracts, season_salaries
from capsheet.plans.league import league_context_frame
from capsheet.session import checkpoint_root
from capsheet.sources.tables import Tables

LIST_COLUMNS = ["year", "rank", "player_id", "team", "salary", "overpay_index", "contract_value_rating"]


def exact_sum_sql(x: str) -> str:
    """Sum as decimals and return a double, so the order rows arrive in cannot
    change the result."""
    return f"CAST(sum(CAST({x} AS DECIMAL(38, 6))) AS DOUBLE)"


def usable_sql(x: str) -> str:
    """The value with null and NaN counted as 0."""
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 0.0D ELSE {x} END"


def best_value_contracts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each season's ``k`` lowest positive overpay indexes. An index of 0 marks zero or
    negative win shares or a contract too cheap to measure, never good value."""
    sc = score_contracts(spark, root).where("overpay_index > 0")
    return top_k(sc, ["year"], [F.col("overpay_index").asc(), F.col("player_id").asc()], k).select(*LIST_COLUMNS)


def worst_contracts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each season's ``k`` highest overpay indexes."""
    sc = score_contracts(spark, root)
    return top_k(sc, ["year"], [F.col("overpay_index").desc(), F.col("player_id").asc()], k).select(*LIST_COLUMNS)


def cap_share_leaders(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each season's ``k`` contracts taking the largest share of the salary cap."""
    sc = score_contracts(spark, root).selectExpr("*", "try_divide(salary, salary_cap) AS cap_share")
    ranked = top_k(sc, ["year"], [F.col("cap_share").desc(), F.col("player_id").asc()], k)
    return ranked.select("year", "rank", "player_id", "salary", "cap_share", "contract_value_rating")


def salary_outliers(spark: SparkSession, root: str, sigmas: float = 3.0) -> DataFrame:
    """Scored contracts paid more than ``sigmas`` population standard deviations
    above their season's mean salary."""
    sc = score_contracts(spark, root)
    stats = sc.groupBy("year").agg(F.expr("avg(salary) AS mean"), F.expr("stddev_pop(salary) AS sd"))
    return sc.join(stats, "year").where(f"sd > 0 AND salary > mean + {float(sigmas)!r}D * sd").selectExpr(
        "year", "player_id", "salary", "try_divide(salary - mean, sd) AS z", "overpay_index")


def team_payroll_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per team-season: scored players, total pay, total win shares, mean rating and
    share of the cap. Traded players count for their last team."""
    return score_contracts(spark, root).groupBy("year", "team").agg(
        F.expr("count(1) AS players"),
        F.expr(f"{exact_sum_sql('salary')} AS total_salary"),
        F.expr(f"{exact_sum_sql(usable_sql('win_shares'))} AS total_win_shares"),
        F.expr("avg(contract_value_rating) AS mean_rating"),
        F.expr("max(salary_cap) AS cap"),
    ).selectExpr("year", "team", "players", "total_salary", "total_win_shares", "mean_rating",
                 "try_divide(total_salary, cap) AS cap_share")


def team_overpay_index(spark: SparkSession, root: str) -> DataFrame:
    """Each scored player's cost per win share against their team's: the team's total
    pay over its total win shares that season, among scored players."""
    sc = score_contracts(spark, root)
    teams = sc.groupBy("year", "team").agg(
        F.expr(f"{exact_sum_sql('salary')} AS team_salary"),
        F.expr(f"{exact_sum_sql(usable_sql('win_shares'))} AS team_win_shares"),
    ).selectExpr("*", "CASE WHEN team_salary > 0 AND team_win_shares > 0 "
                      "THEN try_divide(team_salary, team_win_shares) END AS team_price")
    return sc.join(teams, ["year", "team"]).selectExpr(
        "year", "player_id", "team", "team_salary", "team_win_shares", "team_price",
        f"CASE WHEN team_price IS NOT NULL THEN {round2_sql('try_divide(salary_per_win_share, team_price)')} "
        "END AS team_overpay_index")


def team_win_share_leaders(spark: SparkSession, root: str) -> DataFrame:
    """For each team-season, the scored player with the most win shares (ties go to
    the smaller id) and their contract's value."""
    sc = score_contracts(spark, root).where("win_shares IS NOT NULL AND NOT isnan(win_shares)")
    best = top_k(sc, ["year", "team"], [F.col("win_shares").desc(), F.col("player_id").asc()], 1)
    return best.select("year", "team", "player_id", "win_shares", "salary", "overpay_index",
                       "contract_value_rating")


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Scored contracts per step of the ten-point scale per season, with the share
    of the season's contracts."""
    steps = score_contracts(spark, root).groupBy(
        "year", F.expr("CAST(contract_value_rating * 2 AS INT) AS rating_out_of_ten")
    ).agg(F.expr("count(1) AS contracts"))
    per_year = steps.groupBy("year").agg(F.expr("sum(contracts) AS year_total"))
    return steps.join(per_year, "year").selectExpr(
        "year", "rating_out_of_ten", "contracts", "contracts / year_total AS share")


def age_value_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per age across all seasons: contracts, mean rating, mean positive index and
    the share overpaid (index above 1)."""
    return score_contracts(spark, root).where("age IS NOT NULL").groupBy("age").agg(
        F.expr("count(1) AS contracts"),
        F.expr("avg(contract_value_rating) AS mean_rating"),
        F.expr("avg(CASE WHEN overpay_index > 0 THEN overpay_index END) AS mean_index"),
        F.expr("count_if(overpay_index > 1) / count(1) AS overpaid_share"),
    )


def career_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per player over their scored seasons: count, span, total pay and win
    shares, mean rating and the best-rated season (earliest on ties)."""
    return score_contracts(spark, root).groupBy("player_id").agg(
        F.expr("count(1) AS seasons"),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
        F.expr(f"{exact_sum_sql('salary')} AS total_salary"),
        F.expr(f"{exact_sum_sql(usable_sql('win_shares'))} AS total_win_shares"),
        F.expr("avg(contract_value_rating) AS mean_rating"),
        F.expr("min_by(year, struct(-contract_value_rating, year)) AS best_year"),
    )


def rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change in rating and overpay index since the player's previous scored season.

    The window holds one player's scored seasons, a few dozen rows at most.
    """
    w = Window.partitionBy("player_id").orderBy("year")
    prev = score_contracts(spark, root).select(
        "player_id", "year", "contract_value_rating", "overpay_index",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("contract_value_rating").over(w).alias("prev_rating"),
        F.lag("overpay_index").over(w).alias("prev_index"),
    )
    return prev.where("prev_year IS NOT NULL").selectExpr(
        "player_id", "year", "prev_year",
        "contract_value_rating - prev_rating AS rating_change",
        "overpay_index - prev_index AS index_change")


def contract_history(spark: SparkSession, root: str) -> DataFrame:
    """Every paid season of every player, played or not: salary, win shares, cost per
    win share, index and rating. A season paid but not played has 0.0 win shares,
    no cost or index, and rating 0."""
    t = Tables(spark, root)
    sal = season_salaries(t.player_salaries).drop("salary_text")
    adv = first_rows(t.advanced_stats.where(f"phase = '{REG}'").select(*KEY, "row_ord", "win_shares"), KEY) \
        .selectExpr(*KEY, "win_shares", "true AS played")
    ctx = league_context_frame(t.salary_caps, t.league_totals).select("year", "win_share_price")
    j = sal.join(adv, KEY, "left").join(ctx, "year", "left").selectExpr(
        "player_id", "year", "salary", "win_share_price",
        "CASE WHEN played IS NULL THEN 0.0D ELSE win_shares END AS win_shares",
        "CASE WHEN win_shares > 0 AND NOT isnan(win_shares) THEN try_divide(salary, win_shares) END "
        "AS salary_per_win_share",
    ).selectExpr("*", f"CASE WHEN salary_per_win_share IS NOT NULL AND win_share_price IS NOT NULL THEN "
                      f"{round2_sql('try_divide(salary_per_win_share, win_share_price)')} END AS overpay_index")
    return j.selectExpr(
        "player_id", "year", f"{season_label_sql('year')} AS season", "salary", "win_shares",
        "salary_per_win_share", "overpay_index",
        f"CASE WHEN overpay_index IS NULL THEN 0.0D ELSE {contract_rating_sql()} END AS contract_value_rating")


def comparable_contracts_frame(sc: DataFrame, k: int = 5) -> DataFrame:
    """For each scored contract, the ``k`` other contracts of its season closest in
    overpay index, then in salary, then by id.

    Exact, without pairing every contract with every other one in its season:

    1. Contracts sharing an index value form a group. The ``k`` nearest contracts
       lie within the ``k`` nearest distinct values on each side (each value has at
       least one contract), found with a window over the small table of distinct
       values per season.
    2. Walking those values by index gap, the cumulative count of contracts gives
       the cut-off gap ``g``: every contract closer than ``g`` is taken, and only at
       gap ``g`` does the salary order decide.
    3. If ``g`` is above 0, the contract's own group has at most ``k`` members, and
       it is paired only with the one or two groups at gap ``g``. If ``g`` is 0,
       the choice is inside the contract's own group: contracts there are folded
       into runs of equal salary, each keeping its ``k + 1`` smallest ids, and only
       the ``k`` nearest runs on each side are looked at.
    """
    base = sc.selectExpr("year", "player_id", "overpay_index AS x", "salary")
    groups = base.groupBy("year", "x").agg(F.expr("count(1) AS c"))
    w = Window.partitionBy("year").orderBy("x")
    near = [F.struct(F.col("x").alias("v"), (F.col("c") - 1).alias("cv")).alias("n0")]
    for d in range(1, k + 1):
        near.append(F.lag(F.struct(F.col("x").alias("v"), F.col("c").alias("cv")), d).over(w).alias(f"b{d}"))
        near.append(F.lead(F.struct(F.col("x").alias("v"), F.col("c").alias("cv")), d).over(w).alias(f"a{d}"))
    names = ["n0"] + [f"{side}{d}" for d in range(1, k + 1) for side in ("b", "a")]
    values = groups.select("year", "x", *near) \
        .select("year", "x", F.explode(F.array(*names)).alias("n")).where("n IS NOT NULL") \
        .selectExpr("year", "x", "n.v AS v", "n.cv AS cv", "abs(n.v - x) AS gap")
    lw = Window.partitionBy("year", "x").orderBy("gap").rangeBetween(Window.unboundedPreceding, 0)
    same_gap = Window.partitionBy("year", "x", "gap")
    values = values.withColumn("cum_le", F.sum("cv").over(lw)) \
        .withColumn("cum_lt", F.col("cum_le") - F.sum("cv").over(same_gap))
    cut = values.groupBy("year", "x").agg(
        F.expr(f"min(CASE WHEN cum_le >= {k} THEN gap END) AS g"),
        F.expr(f"min_by(cum_lt, CASE WHEN cum_le >= {k} THEN gap END) AS before_g"))
    values = values.join(cut, ["year", "x"])
    members = base.selectExpr("year", "x AS v", "player_id AS other_player_id", "salary AS other_salary")

    def ranked(pairs: DataFrame, limit: str) -> DataFrame:
        order = Window.partitionBy("year", "player_id").orderBy(
            F.expr("abs(other_salary - salary)"), F.col("other_player_id"))
        return pairs.withColumn("r", F.row_number().over(order)).where(f"r <= {limit}").drop("r")

    cols = ["year", "player_id", "x", "salary", "other_player_id", "v", "other_salary"]
    # Values closer than the cut-off: all their contracts count.
    full = values.where("g IS NULL OR gap < g").select("year", "x", "v")
    taken = base.join(full, ["year", "x"]).join(members, ["year", "v"]) \
        .where("other_player_id <> player_id").select(*cols)
    # At the cut-off gap above 0: pair the (small) own group with the one or two groups there.
    edge = values.where("g > 0 AND gap = g").select("year", "x", "v", (F.lit(k) - F.col("before_g")).alias("need"))
    at_edge = base.join(edge, ["year", "x"]).join(members, ["year", "v"])
    at_edge = ranked(at_edge, "need").select(*cols)
    # Cut-off 0: nearest salaries inside the own group, via runs of equal salary.
    own = cut.where("g = 0").select("year", "x")
    in_own = base.join(own, ["year", "x"])
    sal_rank = Window.partitionBy("year", "x").orderBy("salary")
    in_own = in_own.withColumn("run", F.dense_rank().over(sal_rank))
    runs = top_k(in_own.selectExpr("year", "x", "run", "player_id AS other_player_id", "salary AS other_salary"),
                 ["year", "x", "run"], [F.col("other_player_id").asc()], k + 1, rank_col="pos").drop("pos")
    probes = in_own.select("*", F.explode(F.sequence(F.col("run") - k, F.col("run") + k)).alias("probe"))
    near_runs = probes.join(runs.withColumnRenamed("run", "probe"), ["year", "x", "probe"]) \
        .where("other_player_id <> player_id").selectExpr(*[c if c != "v" else "x AS v" for c in cols])
    near_runs = ranked(near_runs, str(k))
    cands = taken.unionByName(at_edge).unionByName(near_runs)
    order = Window.partitionBy("year", "player_id").orderBy(
        F.expr("abs(v - x)"), F.expr("abs(other_salary - salary)"), F.col("other_player_id"))
    return cands.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").selectExpr(
        "year", "player_id", "rank", "other_player_id", "abs(v - x) AS index_gap")


def comparable_contracts(spark: SparkSession, root: str) -> DataFrame:
    """For every scored contract, the five other contracts of the same season with the
    closest overpay index (then salary, then id).

    The search reads the scored contracts in several branches, so they are computed
    once and checkpointed to the shared checkpoint folder first.
    """
    checkpoint_root(spark)
    return comparable_contracts_frame(score_contracts(spark, root).checkpoint(eager=True))
