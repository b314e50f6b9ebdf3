"""Structured Streaming jobs over the request log.

The log is read as a stream of files, in any order. A first job writes each request
once to a clean table. The other jobs read that table as their own stream and record
their results per micro-batch, so a restart from the checkpoint neither loses nor
repeats anything.
"""

from capsheet.streaming.sinks import PartialCounts, run_to_end
from capsheet.streaming.requests import (
    clean_request_stream, deduplicate_requests, rate_limit_audit, request_volume_windows,
    score_request_stream, session_stream, trending_players_hourly,
)

__all__ = [
    "PartialCounts", "run_to_end", "clean_request_stream", "deduplicate_requests", "rate_limit_audit",
    "request_volume_windows", "score_request_stream", "session_stream", "trending_players_hourly",
]
