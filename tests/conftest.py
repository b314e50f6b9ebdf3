import math
import os
from pathlib import Path

import duckdb
import pytest

from capsheet.session import build_session

TABLES = ("response_log", "player_salaries", "per_game_stats", "advanced_stats", "salary_caps",
          "league_totals", "roster_lines", "request_log", "league_lines")


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[*]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


def duck_for(root: Path):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = root / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    import datetime as dt
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def oracle_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, expected, rel=1e-9):
    """Compare a Spark result with an oracle result (columns, rows), ignoring row order."""
    exp_cols, exp_rows = expected
    cols = spark_df.columns
    assert sorted(cols) == sorted(exp_cols), (cols, exp_cols)
    pos = [exp_cols.index(c) for c in cols]
    a = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    b = sorted((tuple(_norm(r[i]) for i in pos) for r in exp_rows), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
