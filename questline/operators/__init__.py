"""Reusable DataFrame operators: joins, ranking, windows, grids and history."""

from questline.operators.joins import asof_join, bounded_broadcast, window_join
from questline.operators.grouping import keep_first, most_frequent, top_share
from questline.operators.ranking import rank_stats, with_rank_stats
from questline.operators.history import scd2_apply

__all__ = [
    "asof_join",
    "bounded_broadcast",
    "window_join",
    "keep_first",
    "most_frequent",
    "top_share",
    "rank_stats",
    "with_rank_stats",
    "scd2_apply",
]
