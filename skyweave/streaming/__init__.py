"""Structured Streaming versions of the ingest, sync and as-of hit jobs."""

from skyweave.streaming.jobs import (
    stream_hourly_hits,
    stream_latest_weather,
    stream_states_ingest,
    table_stream,
)

__all__ = ["stream_hourly_hits", "stream_latest_weather", "stream_states_ingest", "table_stream"]
