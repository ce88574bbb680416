"""Continuous ingestion of session and transaction files as they land."""

from questline.streaming.ingest import (
    start_session_ingest,
    start_title_day_activity,
    start_transaction_ingest,
)

__all__ = ["start_session_ingest", "start_title_day_activity", "start_transaction_ingest"]
