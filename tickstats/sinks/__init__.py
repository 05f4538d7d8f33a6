"""Sinks: time-series points, line protocol, files and batched senders."""

from tickstats.sinks.history import write_history_day
from tickstats.sinks.points import (
    line_protocol,
    plain_decimal,
    return_points,
    send_lines,
    spool_sender,
    stats_points,
    tick_points,
    to_points,
    write_lines,
)
from tickstats.sinks.published import publish_points, published_points

__all__ = [
    "line_protocol",
    "plain_decimal",
    "publish_points",
    "published_points",
    "return_points",
    "send_lines",
    "spool_sender",
    "stats_points",
    "tick_points",
    "to_points",
    "write_history_day",
    "write_lines",
]
