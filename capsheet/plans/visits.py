"""What callers do within and between their visits: players looked up together, visits
open at once, and the name searches that come before lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsheet.functions.text import contains_ci_sql
from capsheet.functions.times import MICROS
from capsheet.operators.joins import salted_join
from capsheet.operators.ranking import top_k
from capsheet.plans.contracts import REG
from capsheet.plans.requests import ANALYZE, NAMED_PLAYER_SQL, SEARCH, cut_sessions, distinct_requests, sessions_frame
from capsheet.sources.tables import Tables

# Groups that the players of one visit are dealt to by hash. A visit with thousands of players
# becomes some two thousand small pairs of groups, which spread over tasks.
PLAYER_GROUPS = 64


def pair_counts(visited: DataFrame, visit: list[str], item: str) -> DataFrame:
    """``(a, b, visits)`` for every two items of some visit, with ``a < b``. ``visited`` has one row per visit and item.

    Pairs are made from pairs of item groups and counted before they are shuffled."""
    groups = visited.groupBy(*visit, F.expr(f"pmod(xxhash64({item}), {PLAYER_GROUPS})").alias("g")).agg(F.collect_list(item).alias("items"))
    left, right = groups.withColumnsRenamed({"g": "g1", "items": "left"}), groups.withColumnsRenamed({"g": "g2", "items": "right"})
    met = left.join(right, visit).where("g1 < g2 OR (g1 = g2 AND size(left) > 1)").repartition(*visit, "g1", "g2")
    pairs = met.selectExpr("g1 = g2 AS same", "explode(left) AS l", "right").selectExpr("same", "l", "explode(right) AS r").where("NOT same OR l < r")
    return pairs.groupBy(F.expr("least(l, r)").alias("a"), F.expr("greatest(l, r)").alias("b")).agg(F.expr("count(1) AS visits"))


def players_viewed_together(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every player asked about, the ``k`` players looked up in most of the same visits."""
    log = Tables(spark, root).request_log.select("request_id", "client_key", "received_at", "route", "player_id")
    rows, parts = cut_sessions(distinct_requests(log))
    part = ["client_key", "bucket", "part"]
    visited = rows.where(NAMED_PLAYER_SQL).select(*part, "player_id").distinct() \
        .join(parts.select(*part, "session"), part).select("client_key", "session", "player_id").distinct()
    pairs = pair_counts(visited, ["client_key", "session"], "player_id")
    both = pairs.selectExpr("stack(2, a, b, visits, b, a, visits) AS (player_id, other_player_id, visits)")
    return top_k(both, ["player_id"], [F.desc("visits"), F.asc("other_player_id")], k).select("player_id", "rank", "other_player_id", "visits")


def open_by_minute(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Spans (both ends included) open in each minute, and at its busiest instant.

    Starts and ends change a running count. It is carried from minute to minute over one
    row for each minute, and runs on within a minute, so nothing sorts all spans at once.
    """
    minute = MICROS["minute"]
    changes = spans.selectExpr(f"stack(2, unix_micros({start}), 1L, 0L, unix_micros({end}) + 1, 0L, 1L) AS (t, opened, closed)") \
        .groupBy("t").agg(F.expr("sum(opened) AS opened"), F.expr("sum(closed) AS closed")).selectExpr("*", f"floor(t / {minute}) AS minute")
    running = changes.withColumn("level", F.sum(F.expr("opened - closed")).over(Window.partitionBy("minute").orderBy("t")))
    minutes = running.groupBy("minute").agg(
        F.expr("sum(opened) AS opened"), F.expr("sum(opened - closed) AS net"), F.expr("max(level) AS highest"),
        F.expr(f"coalesce(sum(closed) FILTER (WHERE t = minute * {minute}), 0) AS gone"), F.expr(f"min(t) > minute * {minute} AS quiet_start"))
    in_order = Window.orderBy("minute")
    minutes = minutes.select("*", F.coalesce(F.sum("net").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
                             F.lead("minute").over(in_order).alias("next"))
    busy = minutes.selectExpr("minute", "carried - gone + opened AS visits", "carried + IF(quiet_start, greatest(highest, 0), highest) AS peak")
    # Minutes between changes.
    still = minutes.where("next > minute + 1 AND carried + net > 0").selectExpr("explode(sequence(minute + 1, next - 1)) AS minute", "carried + net AS visits", "carried + net AS peak")
    return busy.where("visits > 0").union(still).selectExpr(f"timestamp_micros(minute * {minute}) AS minute_start", "visits", "peak")


def open_visits_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Visits open in each minute, and at its busiest instant."""
    log = distinct_requests(Tables(spark, root).request_log.select("request_id", "client_key", "received_at", "route"))
    return open_by_minute(sessions_frame(log), "session_start", "session_end")


def latest_before(events: DataFrame, key: str, t: str, value: str, wanted: str, bucket_micros: int = MICROS["day"]) -> DataFrame:
    """For rows of ``events`` where ``wanted`` holds, as ``latest``: the greatest ``value`` (a struct that starts with ``t``,
    null where a row has none) of the same ``key`` at an earlier ``t``.

    Each (key, time bucket) looks back in itself, and the latest value of earlier buckets is carried over one row
    for each bucket, so a busy key is split."""
    rows = events.selectExpr("*", f"{value} AS _value", f"floor({t} / {int(bucket_micros)}) AS _bucket")
    inside = Window.partitionBy(key, "_bucket").orderBy(t).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_near", F.max("_value").over(inside))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_bucket").agg(F.max("_value").alias("_last")).select(key, "_bucket", F.max("_last").over(earlier).alias("_far"))
    return rows.where(wanted).join(carried, [key, "_bucket"]).withColumn("latest", F.expr("coalesce(_near, _far)")).drop("_value", "_bucket", "_near", "_far")


def searches_before_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Every contract request with its caller's latest earlier name search, and whether the text typed is part of the
    name of the player looked up."""
    t = Tables(spark, root)
    log = t.request_log.where(f"route = '{ANALYZE}' OR (route = '{SEARCH}' AND query_text != '')")
    events = distinct_requests(log.select("request_id", "client_key", "received_at", "route", "player_id", "query_text")) \
        .selectExpr("request_id", "client_key", "route", "player_id", "query_text", "unix_micros(received_at) AS t")
    found = latest_before(events, "client_key", "t", f"IF(route = '{SEARCH}', struct(t, request_id, query_text), NULL)", f"route = '{ANALYZE}'")
    names = t.per_game_stats.where(f"phase = '{REG}'").groupBy("player_id").agg(F.collect_set("player_name").alias("names"))
    named = salted_join(found, names, ["player_id"], spread_by=F.col("request_id"))
    return named.selectExpr(
        "request_id", "player_id", "latest.request_id AS search_id", "latest.query_text AS query_text", "(t - latest.t) / 1e6D AS seconds_since",
        f"IF(latest IS NULL, NULL, coalesce(exists(names, name -> {contains_ci_sql('name', 'latest.query_text')}), false)) AS led_to_lookup")
