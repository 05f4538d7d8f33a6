"""Sources: stored tables, feed messages (batch and stream), history files."""

from tickstats.sources.history import read_history_files, read_rolled_history
from tickstats.sources.messages import (
    decode_payload,
    decoded_messages,
    queue_messages,
    read_message_queue,
    read_message_stream,
)
from tickstats.sources.tables import (
    read_bar_messages,
    read_history_lines,
    read_late_messages,
    read_price_bars,
    table_path,
)

__all__ = [
    "decode_payload",
    "decoded_messages",
    "queue_messages",
    "read_bar_messages",
    "read_history_files",
    "read_history_lines",
    "read_late_messages",
    "read_message_queue",
    "read_message_stream",
    "read_price_bars",
    "read_rolled_history",
    "table_path",
]
