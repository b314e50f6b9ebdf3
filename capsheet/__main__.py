"""Run one job and store its result.

    python -m capsheet score_contracts --tables s3a://bucket/nba --out s3a://bucket/out/scored
    python -m capsheet --list

Submit the same module with ``spark-submit`` on a cluster; the session takes its
master, resources and ``spark.checkpoint.dir`` from the submit configuration.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from capsheet.catalog import JOBS

    parser = argparse.ArgumentParser(prog="capsheet", description="Run a capsheet job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding the raw tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--partition-by", default="", help="comma-separated partition columns")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "append", "overwrite", "ignore"],
                        help="what to do when --out exists (default: refuse)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    from capsheet.session import build_session

    spark = build_session(app_name=f"capsheet-{args.job}")
    result = JOBS[args.job](spark, args.tables)
    writer = result.write.mode(args.mode).format(args.format)
    parts = [p for p in args.partition_by.split(",") if p]
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
