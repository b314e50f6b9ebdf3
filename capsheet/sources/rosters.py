"""Per-season roster files: ``{year}_player_data.csv`` with lines ``name,player_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsheet.functions.text import trim_ws_sql


def read_roster_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read roster CSV files as raw lines ``(file_name, line_no, line)``.

    Lines are numbered in file order: by the byte offset of the split that holds
    them, then by their position in the scan. The header keeps line 0.
    """
    raw = spark.read.text(pattern).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("scan_pos"),
        F.col("value").alias("line"),
    )
    order = Window.partitionBy("file_name").orderBy("block_start", "scan_pos")
    return raw.select(
        "file_name",
        (F.row_number().over(order) - 1).cast("long").alias("line_no"),
        "line",
    )


def parse_roster_lines(lines: DataFrame) -> DataFrame:
    """One row per named player line: ``(year, line_no, player_name, player_id)``.

    The year is the file name's leading digits; line 0 is the header. A line splits
    at its first comma and both sides lose surrounding white space; a line without
    a comma has a null id, and lines with an empty name are dropped.
    """
    comma = "instr(line, ',')"
    name = trim_ws_sql(f"CASE WHEN {comma} > 0 THEN substring(line, 1, {comma} - 1) ELSE line END")
    pid = f"CASE WHEN {comma} > 0 THEN {trim_ws_sql(f'substring(line, {comma} + 1)')} END"
    return lines.where("line_no <> 0").selectExpr(
        "try_cast(regexp_extract(file_name, '^([0-9]+)', 1) AS INT) AS year",
        "CAST(line_no AS BIGINT) AS line_no",
        f"{name} AS player_name",
        f"{pid} AS player_id",
    ).where("player_name <> ''")
