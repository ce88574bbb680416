"""Run parameters shared by every job.

All dates are explicit: nothing reads the wall clock, so a rebuild over the
same inputs gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Config:
    # History window and calendar span.
    window_start_date: dt.date = dt.date(2025, 8, 1)
    window_end_date: dt.date = dt.date(2026, 8, 5)
    date_spine_end_date: dt.date = dt.date(2026, 11, 3)
    # Reporting date; "now" for every recency figure.
    as_of_date: dt.date = dt.date(2026, 8, 5)
    # Reference instant for account status and history runs.
    as_of_time: dt.datetime = dt.datetime(2026, 8, 5, 6, 0, 0)
    churn_days_threshold: int = 30
    payer_whale_min_usd: str = "300"
    payer_dolphin_min_usd: str = "50"
    payer_minnow_min_usd: str = "0.01"
    min_active_players_threshold: int = 5
    # Raw transactions are stamped in this zone's wall-clock time.
    source_time_zone: str = "America/New_York"
    # A session is valid when its duration lies in this range of seconds.
    valid_session_min_seconds: int = 1
    valid_session_max_seconds: int = 21600
    # Trailing windows for title activity.
    recent_sessions_days: int = 60
    recent_players_days: int = 90
    # Lifecycle thresholds in days.
    launch_window_days: int = 90
    sunset_idle_days: int = 60
    growth_max_age_days: int = 365
    never_played_idle_days: int = 9999
    # Release health.
    release_window_days: int = 10
    crash_rise_threshold: str = "0.05"
    crash_rate_ceiling: str = "0.15"
    overrun_pct_threshold: str = "0.30"
    # Retention triangle offsets 0..N.
    retention_max_week: int = 8
    # Portfolio cut-off for session share.
    session_share_since: dt.date = dt.date(2026, 6, 6)
    # Largest row count a join side may have to be sent whole to every task.
    broadcast_row_limit: int = 2_000_000

    @property
    def history_last_month(self) -> dt.date:
        return self.window_end_date.replace(day=1)
