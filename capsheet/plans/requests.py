"""The service's request log: answering contract requests, demand, top players,
distinct callers, sessions and late-written rows.

Log shipping delivers about one row in a hundred twice; copies share their
``request_id`` and are identical, so "copies count once" is a de-duplication by
``request_id`` (an aggregation that combines before it shuffles). One star
player draws about a tenth of all contract requests, so joins keyed by player
are salted (see ``operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsheet.functions.seasons import season_to_year_sql, strict_season_year_sql
from capsheet.functions.times import MICROS, utc_date_sql, utc_month_sql
from capsheet.operators.joins import salted_join
from capsheet.operators.ranking import top_k
from capsheet.plans.contracts import REG, scored_contracts
from capsheet.sources.tables import Tables, read_table

ANALYZE = "/analyze"
PLAYER_LIST = "/get_players"
SEARCH = "autocomplete"

NAMED_PLAYER_SQL = f"route = '{ANALYZE}' AND player_id IS NOT NULL AND player_id <> ''"


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``request_id``; copies are identical, so any copy is kept."""
    return log.dropDuplicates(["request_id"])


def answer_requests(requests: DataFrame, scored: DataFrame, salt_buckets: int = 16) -> DataFrame:
    """Answer contract requests with the stored scores, or the reason they fail.

    ``requests`` holds the logged requests with ``season`` and ``player_id`` as
    logged (no trimming; case matters); copies of a request are answered once.
    Reasons, checked in order: ``missing_key`` (season or id null or empty),
    ``bad_season`` (not four digits, a hyphen and the next year's two digits),
    ``not_scored`` (no scored contract). ``year`` is set whenever the season is
    well formed; the scores only when the request is answered.
    The lookup is salted by request id, so the requests for a star player are
    spread over ``salt_buckets`` tasks.
    """
    keyed = requests.selectExpr(
        "request_id", "received_at", "season", "player_id",
        "season IS NULL OR season = '' OR player_id IS NULL OR player_id = '' AS missing_key",
        f"{strict_season_year_sql('season')} AS year",
    )
    scores = scored.selectExpr("year", "player_id", "overpay_index", "contract_value_rating", "true AS found")
    j = salted_join(keyed, scores, ["year", "player_id"], "left", buckets=salt_buckets,
                    spread_by=F.col("request_id"), keep_salt=True)
    # Copies share every column, so folding them on (join keys, salt, request id)
    # is folding them on the request id, and the join's partitioning already
    # groups those keys: no second shuffle of the log.
    j = j.dropDuplicates(["year", "player_id", "_salt", "request_id"])
    reason = ("CASE WHEN missing_key THEN 'missing_key' WHEN year IS NULL THEN 'bad_season' "
              "WHEN found IS NULL THEN 'not_scored' END")
    return j.selectExpr("request_id", "received_at", "season", "player_id", "year",
                        "overpay_index", "contract_value_rating", f"{reason} AS reason") \
        .selectExpr("request_id", "received_at", "season", "player_id", "year",
                    "CASE WHEN reason IS NULL THEN overpay_index END AS overpay_index",
                    "CASE WHEN reason IS NULL THEN contract_value_rating END AS contract_value_rating",
                    "reason")


def score_requests_frame(t: Tables) -> DataFrame:
    analyze = t.request_log.where(f"route = '{ANALYZE}'").select("request_id", "received_at", "season", "player_id")
    return answer_requests(analyze, scored_contracts(t))


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged contract request with its overpay index and rating, or the reason
    it cannot be answered."""
    return score_requests_frame(Tables(spark, root)).drop("received_at")


def served_answer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every contract request's real response against what the data calls for: ``right``,
    ``wrongly_answered``, ``wrongly_refused``, ``throttled``, ``failed`` or ``no_response``."""
    due = score_requests_frame(Tables(spark, root)).select("request_id", "reason")
    sent = read_table(spark, root, "response_log").groupBy("request_id").agg(F.expr("min(status) AS status"))
    return due.join(sent, "request_id", "left").selectExpr("request_id", "reason", "status", """CASE
        WHEN status IS NULL THEN 'no_response'
        WHEN status = 429 THEN 'throttled'
        WHEN status = 200 THEN IF(reason IS NULL, 'right', 'wrongly_answered')
        WHEN status = 302 THEN IF(reason IS NULL, 'wrongly_refused', 'right')
        ELSE 'failed' END AS verdict""")


def request_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, contract requests answered and failed by reason."""
    answered = score_requests_frame(Tables(spark, root))
    return answered.groupBy(F.expr(f"{utc_date_sql('received_at')} AS day")).agg(
        F.expr("count(1) AS requests"),
        F.expr("count_if(reason IS NULL) AS scored"),
        F.expr("count_if(reason = 'missing_key') AS missing_key"),
        F.expr("count_if(reason = 'bad_season') AS bad_season"),
        F.expr("count_if(reason = 'not_scored') AS not_scored"),
    )


def request_stat_rows(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season per-game rows of every player-season asked for, keys matched
    exactly as logged. Requested keys are de-duplicated first, so a key asked for
    many times adds nothing and a star player's requests collapse to one row."""
    t = Tables(spark, root)
    keys = t.request_log.where(f"route = '{ANALYZE}'").selectExpr(
        f"{strict_season_year_sql('season')} AS year", "player_id"
    ).where("year IS NOT NULL AND player_id IS NOT NULL").distinct()
    pg = t.per_game_stats
    return pg.where(f"phase = '{REG}'").join(keys, ["year", "player_id"], "left_semi").select(*pg.columns)


def normalize_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct season label in the request log with its end year, parsed the
    way the service does."""
    labels = Tables(spark, root).request_log.where("season IS NOT NULL").select("season").distinct()
    return labels.selectExpr("season", f"{season_to_year_sql('season')} AS year")


def season_demand(spark: SparkSession, root: str) -> DataFrame:
    """Player-list requests per requested season and month, with distinct callers;
    labels that name no season fall in the null year."""
    lists = distinct_requests(Tables(spark, root).request_log.where(f"route = '{PLAYER_LIST}'"))
    return lists.groupBy(
        F.expr(f"{utc_month_sql('received_at')} AS month"), F.expr(f"{season_to_year_sql('season')} AS year")
    ).agg(F.expr("count(1) AS requests"), F.expr("count(DISTINCT client_key) AS clients"))


def most_requested_players(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each UTC day's ``k`` players most asked about in contract requests."""
    reqs = distinct_requests(Tables(spark, root).request_log.where(NAMED_PLAYER_SQL))
    counts = reqs.groupBy(F.expr(f"{utc_date_sql('received_at')} AS day"), "player_id") \
        .agg(F.expr("count(1) AS requests"))
    return top_k(counts, ["day"], [F.col("requests").desc(), F.col("player_id").asc()], k) \
        .select("day", "rank", "player_id", "requests")


def approx_daily_clients(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct callers per UTC day from a HyperLogLog++ sketch (relative standard
    error ``rsd``); copies and late rows change nothing."""
    log = Tables(spark, root).request_log
    return log.groupBy(F.expr(f"{utc_date_sql('received_at')} AS day")).agg(
        F.expr(f"CAST(approx_count_distinct(client_key, {float(rsd)!r}D) AS DOUBLE) AS clients_estimate"))


def approx_top_players(spark: SparkSession, root: str, share: float = 0.01, tracked: int = 50_000) -> DataFrame:
    """Players named in at least ``share`` of all contract requests, with estimated
    request counts.

    One pass over the log folds copies and feeds a frequent-items sketch of bounded
    size beside the total. With ``tracked`` counters the sketch is off by less than a
    ten-thousandth of all requests, so players just under ``share`` may appear too.
    """
    reqs = distinct_requests(Tables(spark, root).request_log.where(NAMED_PLAYER_SQL).select("request_id", "player_id"))
    most = int(1 / share) + 20
    found = reqs.agg(F.expr(f"approx_top_k(player_id, {most}, {int(tracked)}) AS top"), F.expr("count(1) AS total"))
    return found.selectExpr("inline(top)", "total").where(f"count >= {0.95 * share!r}D * total") \
        .selectExpr("item AS player_id", "count AS requests_estimate")


# Sessions end after more than thirty minutes of silence; a gap of exactly thirty
# minutes continues the session.
SESSION_GAP_MICROS = 30 * MICROS["minute"]


def cut_sessions(requests: DataFrame, bucket_micros: int = MICROS["ten_minutes"]) -> tuple[DataFrame, DataFrame]:
    """Group one-row-per-request input into per-caller sessions.

    Two phases, so one very busy caller is not sorted in a single task: first,
    sessions are cut within each (caller, time bucket); then the partial sessions,
    a few per bucket, are ordered per caller and joined wherever the silence
    between one partial's last request and the next partial's first is thirty
    minutes or less. Both phases find session starts with ``lag`` and number them
    with a running sum.

    Returns the requests with the partial session they belong to (``client_key``,
    ``bucket``, ``part``), and the partial sessions with their number of ``session``.
    """
    gap = SESSION_GAP_MICROS
    rows = requests.selectExpr("*", "unix_micros(received_at) AS t",
                               f"floor(unix_micros(received_at) / {int(bucket_micros)}) AS bucket")
    in_bucket = Window.partitionBy("client_key", "bucket").orderBy("t")
    rows = rows.withColumn("prev", F.lag("t").over(in_bucket)) \
        .withColumn("part", F.sum(F.expr(f"CASE WHEN prev IS NULL OR t - prev > {gap} THEN 1 ELSE 0 END"))
                    .over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    parts = rows.groupBy("client_key", "bucket", "part").agg(
        F.expr("min(t) AS first_t"), F.expr("max(t) AS last_t"), F.expr("count(1) AS n"),
        F.expr(f"count_if(route = '{ANALYZE}') AS n_analyze"))
    per_caller = Window.partitionBy("client_key").orderBy("first_t")
    parts = parts.withColumn("prev_last", F.lag("last_t").over(per_caller)) \
        .withColumn("session", F.sum(F.expr(
            f"CASE WHEN prev_last IS NULL OR first_t - prev_last > {gap} THEN 1 ELSE 0 END"))
            .over(per_caller.rowsBetween(Window.unboundedPreceding, 0)))
    return rows, parts


def sessions_frame(requests: DataFrame) -> DataFrame:
    """Per-caller sessions with their span and number of requests."""
    _, parts = cut_sessions(requests.select("client_key", "route", "received_at"))
    return parts.groupBy("client_key", "session").agg(
        F.expr("timestamp_micros(min(first_t)) AS session_start"),
        F.expr("timestamp_micros(max(last_t)) AS session_end"),
        F.expr("sum(n) AS requests"),
        F.expr("sum(n_analyze) AS analyze_requests"),
    ).drop("session")


def client_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each caller's visits, split by more than thirty minutes of silence."""
    return sessions_frame(distinct_requests(Tables(spark, root).request_log
                                            .select("request_id", "client_key", "received_at", "route")))


def late_rows(log: DataFrame, allowance_minutes: int = 10, bucket_micros: int = MICROS["minute"]) -> DataFrame:
    """Rows a streaming job with a ``allowance_minutes`` lateness allowance on
    ``received_at`` would drop.

    A row's watermark is the largest ``received_at`` among rows written strictly
    earlier (by ``logged_at``), minus the allowance. Rather than one global running
    maximum, the log is cut into ``logged_at`` buckets: each bucket's maximum is
    carried forward over a small table of buckets, and within a bucket a running
    maximum over the strictly earlier rows finishes the job.
    """
    allowance = int(allowance_minutes) * MICROS["minute"]
    rows = log.selectExpr("request_id", "received_at", "logged_at",
                          "unix_micros(received_at) AS r", "unix_micros(logged_at) AS l",
                          f"floor(unix_micros(logged_at) / {int(bucket_micros)}) AS bucket")
    in_bucket = Window.partitionBy("bucket").orderBy("l").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", F.max("r").over(in_bucket).alias("prior_in_bucket"))
    buckets = rows.groupBy("bucket").agg(F.expr("max(r) AS bucket_max"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("bucket", F.max("bucket_max").over(before).alias("prior_buckets"))
    marked = rows.join(carried, "bucket").selectExpr(
        "request_id", "received_at", "logged_at", "r", "l",
        f"greatest(prior_buckets, prior_in_bucket) - {allowance} AS wm")
    late = marked.where("r < wm").dropDuplicates(["request_id"])
    return late.selectExpr("request_id", "received_at", "logged_at", "timestamp_micros(wm) AS watermark",
                           "(l - r) / 1e6D AS delay_seconds")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Log rows a ten-minute lateness allowance on arrival time would have dropped
    from streaming results."""
    return late_rows(Tables(spark, root).request_log)


def request_latency_by_route(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per route and UTC day of arrival: requests and how late their log rows were
    written (median, 95th and 99th percentile and maximum delay in seconds).

    The delay distribution sizes the lateness allowance of the streaming jobs.
    Percentiles come from ``percentile_approx`` sketches (rank error at most
    n / ``accuracy``), which merge across partitions without holding a day's rows.
    """
    reqs = distinct_requests(Tables(spark, root).request_log.select("request_id", "route", "received_at", "logged_at"))
    delay = "(unix_micros(logged_at) - unix_micros(received_at)) / 1e6D"
    return reqs.groupBy("route", F.expr(f"{utc_date_sql('received_at')} AS day")).agg(
        F.expr("count(1) AS requests"),
        F.expr(f"percentile_approx({delay}, array(0.5D, 0.95D, 0.99D), {int(accuracy)}) AS q"),
        F.expr(f"max({delay}) AS max_delay_seconds"),
    ).selectExpr("route", "day", "requests", "q[0] AS p50_delay_seconds", "q[1] AS p95_delay_seconds",
                 "q[2] AS p99_delay_seconds", "max_delay_seconds")
