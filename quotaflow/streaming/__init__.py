"""Structured Streaming jobs that keep the activity tables current as raw
activity rows arrive."""

from quotaflow.streaming.activities import (
    ActivityStreamSink, read_activity_facts, read_staged_activities, run_activity_stream, survivor_rows,
)

__all__ = [
    "ActivityStreamSink", "read_activity_facts", "read_staged_activities", "run_activity_stream", "survivor_rows",
]
