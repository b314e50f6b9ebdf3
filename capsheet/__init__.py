"""capsheet: basketball contract-value analytics as Spark DataFrame jobs.

The package scores every player in every season against the league's price of a
win (cost per win share, overpay index, a 0-5 contract rating and a
performance-adjusted salary), and serves rosters, name search, career histories,
team comparisons and request-log analytics, all as composable DataFrame plans.

Layout:

* ``functions``  column expressions: money parsing and formatting, season labels,
  exact two-place rounding, text search.
* ``sources``    readers and writers for the raw tables (parquet, CSV, JDBC).
* ``operators``  reusable DataFrame operators: first row per key, trade collapse,
  top-k per group, skew-safe joins.
* ``plans``      the jobs themselves, one function per query.
* ``streaming``  Structured Streaming jobs over the request log.
"""

from capsheet.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
