"""DataFrame -> DataFrame operators: parsing, returns, history, statistics."""

from tickstats.operators.history import (
    classify_history_lines,
    clean_history,
    history_rejects,
    history_scan,
    newest_first,
    split_history,
    union_history,
)
from tickstats.operators.parse import (
    REASONS,
    arrival_ticks,
    classify_messages,
    parse_ticks,
    reject_counts,
    rejected_messages,
)
from tickstats.operators.quality import bar_gaps, feed_quality, history_coverage
from tickstats.operators.returns import (
    clean_bars,
    derive_history,
    restated_returns,
    rewindow_returns,
    tick_returns,
    tumbling_returns,
    window_fold,
    window_returns,
)
from tickstats.operators.risk import drawdowns, return_correlations, risk_report, tail_losses
from tickstats.operators.rollups import market_beta, rollup_bars
from tickstats.operators.sequence import with_previous
from tickstats.operators.stats import (
    daily_return_stats,
    history_seed,
    latest_stats,
    merge_states,
    moment_state,
    restated_stats,
    return_alerts,
    return_shape,
    return_stats,
    running_from_state,
    running_shape,
    running_stats,
    shape_state,
)

__all__ = [
    "REASONS",
    "arrival_ticks",
    "bar_gaps",
    "classify_history_lines",
    "classify_messages",
    "clean_bars",
    "clean_history",
    "daily_return_stats",
    "derive_history",
    "drawdowns",
    "feed_quality",
    "history_coverage",
    "history_rejects",
    "history_scan",
    "history_seed",
    "latest_stats",
    "market_beta",
    "merge_states",
    "moment_state",
    "newest_first",
    "parse_ticks",
    "reject_counts",
    "rejected_messages",
    "restated_returns",
    "restated_stats",
    "return_alerts",
    "return_correlations",
    "return_shape",
    "return_stats",
    "rewindow_returns",
    "risk_report",
    "rollup_bars",
    "running_from_state",
    "running_shape",
    "running_stats",
    "shape_state",
    "split_history",
    "tail_losses",
    "tick_returns",
    "tumbling_returns",
    "union_history",
    "window_fold",
    "window_returns",
    "with_previous",
]
