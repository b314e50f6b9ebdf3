"""Readers and writers for the raw tables."""

from capsheet.sources.tables import (
    TABLE_NAMES, Tables, read_table, scan_seasons, scan_table, scan_tables,
)
from capsheet.sources.rosters import parse_roster_lines, read_roster_files
from capsheet.sources.season_files import read_caps_csv, read_league_csv
from capsheet.sources.versions import current_version, read_replaced, replace_table

__all__ = [
    "TABLE_NAMES", "Tables", "read_table", "scan_table", "scan_tables",
    "replace_table", "read_replaced", "current_version", "parse_roster_lines", "read_roster_files", "read_caps_csv", "read_league_csv",
]
