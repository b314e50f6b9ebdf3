"""Streaming jobs over the request log.

Stage one (``deduplicate_requests``) writes each request once, whatever the order of the
log files: copies share ``logged_at``, so a micro-batch is compared with the rows that
earlier ones stored for its ``logged_at`` dates.

Stage two reads the clean table as a stream. Each micro-batch writes its own partial counts
under its number, and the result is their sum. No watermark decides what counts, so rows
count in their window however late they were written, and no state grows with the log. The
rate limit audit keeps its counts in Spark's state store instead, until they are final.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.functions.times import utc_date_sql
from capsheet.operators.ranking import top_k
from capsheet.plans.requests import ANALYZE, NAMED_PLAYER_SQL, PLAYER_LIST, answer_requests, sessions_frame
from capsheet.session import work_dir
from capsheet.sources.tables import SCHEMAS
from capsheet.streaming.sinks import PartialCounts, read_or_empty, run_to_end

LOG_SCHEMA = SCHEMAS["request_log"]
CLEAN_SCHEMA = f"{LOG_SCHEMA}, batch_id BIGINT, logged_date DATE"

# The service's request limit per caller.
REQUESTS_PER_MINUTE = 10

# Rows are written minutes to hours after their request. None is expected later than this.
LATEST_ARRIVAL = "2 days"


# ---------------------------------------------------------------- sources

# Files per micro-batch when reading a folder of log files: a backlog is worked
# through in bounded batches instead of one batch holding all of it.
MAX_FILES_PER_TRIGGER = 1000

# Most files that a micro-batch writes for one date; as many tasks can share its rows.
FILES_PER_DATE = 4


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Read the log as a stream of files. ``path`` is a folder of log files, or one
    file (its folder is watched with a file-name filter)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jvm_path.getName()).parquet(jvm_path.getParent().toString())


def _source_identity(spark: SparkSession, path: str) -> str:
    """A folder of log files is identified by its path (new files are new data); a
    single file also by its size and modification time, so a file replaced under
    the same name starts a new job instead of being taken as already read."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return path
    status = fs.getFileStatus(jvm_path)
    if status.isDirectory():
        return path
    return f"{path}|{status.getLen()}|{status.getModificationTime()}"


def _job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable per-source folder for a job's checkpoint and output: rerunning on the
    same source resumes; another source gets its own folder."""
    tag = hashlib.sha1(_source_identity(spark, source).encode()).hexdigest()[:12]
    return work_dir(spark, "streams", f"{job}-{tag}")


# ---------------------------------------------------------------- stage one

def deduplicate_requests_to(spark: SparkSession, log_path: str, out_dir: str,
                            max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> str:
    """Add each request of the log once to ``out_dir/table`` (checkpoint in
    ``out_dir/checkpoint``), processing everything available. Returns the table path.

    A micro-batch writes only its own ``batch_id`` folder, which a repeated attempt
    overwrites. Rows are dealt out by date and a share of it that copies have in common,
    so one shuffle both brings copies together and keeps files few.
    """
    table = f"{out_dir}/table"

    def add(batch: DataFrame, batch_id: int) -> None:
        shares = batch.selectExpr("*", f"{utc_date_sql('logged_at')} AS logged_date", f"pmod(xxhash64(logged_at), {FILES_PER_DATE}) AS share")
        new = once = shares.repartition("logged_date", "share").dropDuplicates(["logged_date", "share", "request_id"]).drop("share")
        if batch_id:  # before the first micro-batch, nothing is stored
            once = once.persist()
            dates = [r[0] for r in once.select("logged_date").distinct().collect()]
            stored = read_or_empty(spark, table, CLEAN_SCHEMA).where(f"batch_id < {int(batch_id)}").where(F.col("logged_date").isin(dates))
            new = once.join(stored.select("request_id"), "request_id", "left_anti").select(*once.columns).hint("rebalance", "logged_date")
        new.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("logged_date").parquet(f"{table}/batch_id={int(batch_id)}")
        once.unpersist()

    run_to_end(log_stream(spark, log_path, max_files_per_trigger).writeStream.foreachBatch(add)
               .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    return table


def clean_request_stream(spark: SparkSession, root: str) -> str:
    """Run stage one for the log under ``root``; returns the clean table's path."""
    log_path = f"{root.rstrip('/')}/request_log.parquet"
    return deduplicate_requests_to(spark, log_path, _job_dir(spark, "requests_once", log_path))


def deduplicate_requests(spark: SparkSession, root: str) -> DataFrame:
    """The clean log: each request once, every column unchanged."""
    return read_or_empty(spark, clean_request_stream(spark, root), CLEAN_SCHEMA).drop("batch_id", "logged_date")


def read_clean(spark: SparkSession, table: str) -> DataFrame:
    """The clean table as a stream."""
    return (spark.readStream.schema(CLEAN_SCHEMA)
            .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER).parquet(table).drop("batch_id", "logged_date"))


def _count_by(stream: DataFrame, keys: dict[str, str], schema: str, out_dir: str, repeated: bool = True) -> DataFrame:
    """Requests of the whole stream by ``keys`` (expressions by name), from each micro-batch's own counts. Keys that are
    hardly ``repeated`` are stored request by request, as adding them up twice would shuffle nearly all of them twice."""
    counts = PartialCounts(f"{out_dir}/counts")

    def count(batch: DataFrame, batch_id: int) -> None:
        named = batch.select(*[F.expr(e).alias(k) for k, e in keys.items()])
        counts.write_batch(named.groupBy(*keys).agg(F.expr("count(1) AS requests")) if repeated else named.selectExpr("*", "1L AS requests"), batch_id)

    run_to_end(stream.writeStream.foreachBatch(count).option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    return counts.total(stream.sparkSession, list(keys), schema)


def _start_of(minutes: int) -> str:
    """Start of the window of so many minutes that ``received_at`` lies in."""
    return f"timestamp_micros(unix_micros(received_at) - pmod(unix_micros(received_at), {minutes * 60_000_000}))"


# ---------------------------------------------------------------- windows

def request_volume_windows_from(spark: SparkSession, clean_table: str, out_dir: str) -> DataFrame:
    """Requests and distinct callers per route in ten-minute windows of arrival time.

    Counts are kept per (window, route, caller): distinct callers are the number of
    callers with a row, and requests (already de-duplicated) add up.
    """
    current = _count_by(read_clean(spark, clean_table), {"window_start": _start_of(10), "route": "route", "client_key": "client_key"},
                        "window_start TIMESTAMP, route STRING, client_key STRING, requests BIGINT", out_dir, repeated=False)
    return current.groupBy("window_start", "route").agg(
        F.expr("sum(requests) AS requests"), F.expr("count(1) AS clients"))


def request_volume_windows(spark: SparkSession, root: str) -> DataFrame:
    """Reading the log as a stream: requests and callers per route per ten minutes."""
    clean = clean_request_stream(spark, root)
    return request_volume_windows_from(spark, clean, _job_dir(spark, "volume_windows_counts", clean))


def trending_players_hourly_from(spark: SparkSession, clean_table: str, out_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most requested players in every hour of arrival time."""
    current = _count_by(read_clean(spark, clean_table).where(NAMED_PLAYER_SQL), {"window_start": _start_of(60), "player_id": "player_id"},
                        "window_start TIMESTAMP, player_id STRING, requests BIGINT", out_dir)
    return top_k(current, ["window_start"], [F.col("requests").desc(), F.col("player_id").asc()], k) \
        .select("window_start", "rank", "player_id", "requests")


def trending_players_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Reading the log as a stream: the three most requested players per hour."""
    clean = clean_request_stream(spark, root)
    return trending_players_hourly_from(spark, clean, _job_dir(spark, "trending_hourly_counts", clean))


# ---------------------------------------------------------------- rate limit

def rate_limit_audit_from(spark: SparkSession, clean_table: str, out_dir: str) -> DataFrame:
    """Callers' minutes with more server requests than the limit: count, how many
    were over, and the first request over the limit.

    Spark's state store holds a count for each caller and minute until rows of that
    minute can no longer arrive, ``LATEST_ARRIVAL`` after it. Only minutes over the
    limit are written. All that is available is one micro-batch, as files may come in
    any order and the watermark moves between micro-batches.

    Only minutes over the limit need their eleventh request; it is looked up in
    the clean table for those minutes alone, with a per-minute top-k that limits
    each input partition to eleven rows per minute before shuffling.
    """
    server = f"route IN ('{ANALYZE}', '{PLAYER_LIST}')"
    found = f"{out_dir}/over"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(f"requests > {REQUESTS_PER_MINUTE}").selectExpr("client_key", "window.start AS minute_start", "requests") \
            .write.mode("overwrite").parquet(f"{found}/batch_id={int(batch_id)}")

    counts = spark.readStream.schema(CLEAN_SCHEMA).parquet(clean_table).where(server).withWatermark("received_at", LATEST_ARRIVAL) \
        .groupBy("client_key", F.window("received_at", "1 minute")).agg(F.expr("count(1) AS requests"))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    # A minute is written again when more of its requests arrive; the highest count is the latest.
    over = read_or_empty(spark, found, "client_key STRING, minute_start TIMESTAMP, requests BIGINT, batch_id BIGINT") \
        .groupBy("client_key", "minute_start").agg(F.expr("max(requests) AS requests"))
    rows = read_or_empty(spark, clean_table, CLEAN_SCHEMA).where(server) \
        .selectExpr("client_key", f"{_start_of(1)} AS minute_start", "received_at", "request_id") \
        .join(over.select("client_key", "minute_start"), ["client_key", "minute_start"], "left_semi")
    nth = top_k(rows, ["client_key", "minute_start"], [F.col("received_at").asc(), F.col("request_id").asc()],
                REQUESTS_PER_MINUTE + 1).where(f"rank = {REQUESTS_PER_MINUTE + 1}") \
        .selectExpr("client_key", "minute_start", "request_id AS first_rejected_id")
    return over.join(nth, ["client_key", "minute_start"]).selectExpr(
        "client_key", "minute_start", "requests", f"requests - {REQUESTS_PER_MINUTE} AS rejected",
        "first_rejected_id")


def rate_limit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reading the log as a stream: each caller's minutes over the limit of ten."""
    clean = clean_request_stream(spark, root)
    return rate_limit_audit_from(spark, clean, _job_dir(spark, "rate_limit_minutes", clean))


# ---------------------------------------------------------------- answers

def score_request_stream_from(spark: SparkSession, clean_table: str, scored: DataFrame, out_dir: str) -> DataFrame:
    """Answer contract requests as they arrive against stored scores.

    Each micro-batch (already free of copies) is answered with the batch join of
    ``plans.requests.answer_requests`` and written to its own ``batch_id``
    folder; a replayed batch overwrites its own answers, so every request is
    answered exactly once.
    """
    answers = f"{out_dir}/answers"

    def answer(batch: DataFrame, batch_id: int) -> None:
        out = answer_requests(batch, scored).drop("received_at")
        out.write.mode("overwrite").parquet(f"{answers}/batch_id={int(batch_id)}")

    s = read_clean(spark, clean_table).where(f"route = '{ANALYZE}'") \
        .select("request_id", "received_at", "season", "player_id")
    q = (s.writeStream.foreachBatch(answer).option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    schema = ("request_id BIGINT, season STRING, player_id STRING, year INT, overpay_index DOUBLE, "
              "contract_value_rating DOUBLE, reason STRING, batch_id BIGINT")
    return read_or_empty(spark, answers, schema).drop("batch_id")


def score_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score contract requests continuously against the stored scored contracts. When the
    scores change, all requests are answered anew."""
    from capsheet.plans.storage import publish_scored_contracts_to, stored_contracts_path
    clean = clean_request_stream(spark, root)
    stored = stored_contracts_path(spark, root)
    publish_scored_contracts_to(spark, root, stored)
    scored = spark.read.parquet(stored)
    version = scored.selectExpr("count(1)", "sum(CAST(xxhash64(*) AS DECIMAL(38, 0)))").first()
    return score_request_stream_from(spark, clean, scored, _job_dir(spark, "answers", f"{clean}|{stored}|{tuple(version)}"))


# ---------------------------------------------------------------- sessions

def session_stream(spark: SparkSession, clean_table: str, out_dir: str) -> DataFrame:
    """Caller sessions, kept current as requests arrive: each micro-batch finds the sessions of the
    callers in it anew from the clean table, and a caller's latest ones hold."""
    schema = ("client_key STRING, session_start TIMESTAMP, session_end TIMESTAMP, requests BIGINT, "
              "analyze_requests BIGINT, batch_id BIGINT")

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = read_or_empty(spark, clean_table, CLEAN_SCHEMA).join(batch.select("client_key").distinct(), "client_key", "left_semi")
        sessions_frame(rows).write.mode("overwrite").parquet(f"{out_dir}/table/batch_id={int(batch_id)}")

    run_to_end(read_clean(spark, clean_table).writeStream.foreachBatch(update)
               .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    found = read_or_empty(spark, f"{out_dir}/table", schema)
    return found.join(found.groupBy("client_key").agg(F.expr("max(batch_id) AS batch_id")), ["client_key", "batch_id"]).drop("batch_id")
